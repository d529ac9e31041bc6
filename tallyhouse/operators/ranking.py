"""Exact ranking without sorting a whole group in one task. Ties follow SQL `RANK` semantics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.sequences import slice_by_magnitude, with_running_values


def rank_distinct_values(
    df: DataFrame, value_col: str, within: Sequence[str] = (), descending: bool = True
) -> DataFrame:
    """Rank the distinct values of a non-null numeric column within each group.

    Adds `rank` and `cumulative`, the sum of the value over all rows of that rank or better. Rows
    are counted per value first, so any number of tied rows collapses to a single row.
    """
    value_counts = df.groupBy(*within, value_col).agg(F.count("*").alias("tied"))
    running_totals = with_running_values(
        slice_by_magnitude(value_counts, value_col),
        within,
        [value_col],
        sums={"through": F.col("tied"), "cumulative": F.col(value_col) * F.col("tied")},
        descending=descending,
    )
    rank = F.col("through") - F.col("tied") + 1
    return running_totals.select(*within, value_col, rank.alias("rank"), "cumulative")


def with_rank(
    df: DataFrame,
    value_col: str,
    rank_col: str,
    within: Sequence[str] = (),
    descending: bool = True,
) -> DataFrame:
    """Add each row's rank by `value_col` within its group."""
    ranks = rank_distinct_values(df, value_col, within, descending)
    return df.join(
        ranks.select(*within, value_col, F.col("rank").alias(rank_col)),
        [*within, value_col],
    )


def top_n_with_ties(
    df: DataFrame, value_col: str, rank_col: str, n: int, within: Sequence[str] = ()
) -> DataFrame:
    """Return rows with rank <= `n` by descending `value_col`. Ties can yield more than `n` rows.

    Every qualifying value occurs in a group's first `n` rows, and Spark applies that limit in each
    task before the shuffle. A join then retrieves all tied rows.
    """
    # Sort on every column so both reads of `df` have the same plan and Spark reuses their shuffles.
    window = Window.partitionBy(*within).orderBy(F.desc(value_col), *df.columns)
    top_rows = df.withColumn(rank_col, F.row_number().over(window)).filter(
        F.col(rank_col) <= n
    )
    ranks = top_rows.groupBy(*within, value_col).agg(
        F.min(rank_col).cast("bigint").alias(rank_col)
    )
    # Without grouping keys there are at most `n` ranks, so they can be broadcast.
    ranks = ranks if within else F.broadcast(ranks)
    return df.join(ranks, [*within, value_col]).select(*df.columns, rank_col)


def top_n_rows(df: DataFrame, value_col: str, tie_breaker: str, n: int) -> DataFrame:
    """Return the top `n` rows by `value_col` with a 1-based `position`. The lower id wins ties."""
    sort_cols = (F.desc(value_col), tie_breaker)
    position = F.row_number().over(Window.orderBy(*sort_cols)).cast("bigint")
    return df.orderBy(*sort_cols).limit(n).withColumn("position", position)
