"""Skew-tolerant running sums, lagged values and row numbers.

A plain window sorts each window partition in one task, which becomes a bottleneck when one customer
or region has a large share of the rows. These operators split each sequence into contiguous slices.
Each slice is windowed independently, and a second window over one summary row per slice supplies
the carry-over from preceding slices.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.runtime import materialize

SLICE_COLUMN = "_slice"
SLICE_BITS = 15
SLICES_PER_LOG_UNIT = 128


def slice_by_sort_order(rows: DataFrame, *columns: str) -> DataFrame:
    """Sort rows by their key and order columns, and split them into slices of 2^`SLICE_BITS` rows.

    Spark samples range boundaries when sorting, so the result is materialized to ensure that all
    consumers see the same slices.
    """
    slice_id = F.shiftright(F.monotonically_increasing_id(), SLICE_BITS)
    return materialize(rows.orderBy(*columns).withColumn(SLICE_COLUMN, slice_id))


def slice_by_magnitude(rows: DataFrame, value: str) -> DataFrame:
    """Split rows into log-scale slices, each spanning under 1% of `value`, without an extra pass.

    This suits distinct monetary amounts: a slice near `v` fits about `v` distinct amounts in cents,
    and at most `total / v` rows can be that large, so slice size is bounded by `sqrt(total)`.
    """
    numeric_value = F.col(value).cast("double")
    magnitude = F.signum(numeric_value) * F.log1p(F.abs(numeric_value))
    return rows.withColumn(SLICE_COLUMN, F.floor(magnitude * SLICES_PER_LOG_UNIT))


def with_running_values(
    sliced: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    sums: Mapping[str, Column] | None = None,
    previous: Mapping[str, Column] | None = None,
    descending: bool = False,
) -> DataFrame:
    """Add running columns to sliced rows, partitioned by the non-null `keys` and sorted by `order`.

    Each entry in `sums` yields a running total including the current row. Each entry in `previous`
    yields the last non-null value before the current row. `order` must be unique within a key.
    """
    direction, last_by = (F.desc, F.min_by) if descending else (F.asc, F.max_by)
    row_window = Window.partitionBy(*keys, SLICE_COLUMN).orderBy(*map(direction, order))
    running_window = row_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    prior_rows = row_window.rowsBetween(Window.unboundedPreceding, -1)
    slice_window = Window.partitionBy(*keys).orderBy(direction(SLICE_COLUMN))
    prior_slices = slice_window.rowsBetween(Window.unboundedPreceding, -1)

    local_cols = {}
    slice_aggs = []
    carry_cols = []
    output_cols = {}
    for name, value in (sums or {}).items():
        local_cols[name] = F.sum(value).over(running_window)
        slice_aggs.append(F.sum(value).alias(name))
        carry_cols.append(F.sum(name).over(prior_slices).alias(f"_carried_{name}"))
        output_cols[name] = F.col(name) + F.coalesce(f"_carried_{name}", F.lit(0))
    for name, value in (previous or {}).items():
        local_cols[name] = F.last(value, ignorenulls=True).over(prior_rows)
        slice_aggs.append(
            last_by(value, F.when(value.isNotNull(), F.struct(*order))).alias(name)
        )
        carry_cols.append(
            F.last(name, ignorenulls=True).over(prior_slices).alias(f"_carried_{name}")
        )
        output_cols[name] = F.coalesce(name, f"_carried_{name}")

    # Most keys fit in a single slice and need no carry-over.
    carry_over = (
        sliced.groupBy(*keys, SLICE_COLUMN)
        .agg(*slice_aggs)
        .select(
            *keys,
            SLICE_COLUMN,
            *carry_cols,
            F.row_number().over(slice_window).alias("_slice_number"),
        )
        .filter(F.col("_slice_number") > 1)
    )
    return (
        sliced.withColumns(local_cols)
        .join(carry_over, [*keys, SLICE_COLUMN], "left")
        .select(
            *sliced.columns, *(value.alias(name) for name, value in output_cols.items())
        )
    )


def with_row_numbers(rows: DataFrame, name: str, *order: Column | str) -> DataFrame:
    """Add a global 1-based row number sorted by `order`, using one distributed sort."""
    position_cols = {
        "_chunk": F.spark_partition_id(),
        name: F.monotonically_increasing_id(),
    }
    return to_global_row_numbers(
        materialize(rows.orderBy(*order).withColumns(position_cols)), "_chunk", name
    )


def to_global_row_numbers(rows: DataFrame, chunk: str, number: str) -> DataFrame:
    """Convert `number`, which is consecutive within each `chunk`, to a global 1-based row number.

    A chunk is a file or a partition, so there are no more chunks than tasks in a stage. The offsets
    are materialized so that Spark knows their size and can broadcast them to avoid a shuffle.
    """
    offsets = materialize(
        rows.groupBy(chunk)
        .agg(F.count("*").alias("size"), F.max(number).alias("last"))
        .select(
            chunk,
            (F.sum("size").over(Window.orderBy(chunk)) - F.col("last")).alias(
                "_offset"
            ),
        )
    )
    global_row_number = F.col(number) + F.col("_offset")
    return (
        rows.join(offsets, chunk)
        .withColumn(number, global_row_number)
        .drop(chunk, "_offset")
    )
