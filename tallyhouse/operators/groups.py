"""Skew-tolerant helpers for adding group-level aggregates to each row.

A window would send an entire group to one task. So would a plain join with the group's aggregate,
because Spark only splits a skewed join key when both sides come directly from a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.runtime import materialize

NUM_SALT_BUCKETS = 1024

# An aggregate function that can merge its own partial results (min, max or sum), and its input.
AggregateSpec = tuple[Callable[[Column | str], Column], Column | str]


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    values: Mapping[str, AggregateSpec],
) -> DataFrame:
    """Add group-level aggregates to each row. The grouping keys must not be null.

    Groups are salted by the `spread_by` column. Only salt values present in the data are joined
    back, so small groups are not replicated.
    """
    salted = df.withColumn(
        "_salt", F.pmod(F.xxhash64(spread_by), F.lit(NUM_SALT_BUCKETS))
    )
    window = Window.partitionBy(*keys)
    aggregates = (
        salted.groupBy(*keys, "_salt")
        .agg(*(agg_fn(value).alias(name) for name, (agg_fn, value) in values.items()))
        .withColumns(
            {name: agg_fn(name).over(window) for name, (agg_fn, _) in values.items()}
        )
    )
    return salted.join(aggregates, [*keys, "_salt"]).select(*df.columns, *values)


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], id_col: str, min_id_col: str
) -> DataFrame:
    """Return the duplicated `keys`, each with its minimum `id_col` as `min_id_col`.

    The result is materialized, so a join can broadcast it if small or split skewed keys otherwise.
    """
    groups = df.groupBy(*keys).agg(
        F.min(id_col).alias(min_id_col), F.count("*").alias("_rows")
    )
    return materialize(groups.filter(F.col("_rows") > 1).drop("_rows"))
