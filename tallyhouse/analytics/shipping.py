"""Shipping lead times and open order backlog."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.analytics import rollups
from tallyhouse.functions.dates import month_label
from tallyhouse.functions.money import to_amount, total
from tallyhouse.runtime import materialize, union_all
from tallyhouse.schema import SalesTables


def shipped_orders(tables: SalesTables) -> DataFrame:
    """Return orders with valid order and ship dates, joined to customers with a known region."""
    return (
        rollups.parse_order_dates(tables.orders)
        .filter(F.isnotnull("days_to_ship"))
        .join(rollups.get_customers_with_known_region(tables), "customer_id")
    )


def shipping_percentiles(tables: SalesTables, slow_after_days: int = 7) -> DataFrame:
    """Return exact nearest-rank p50, p90 and p99 days to ship per region and month.

    Orders are first counted by `days_to_ship`, so only a small histogram needs sorting.
    """
    days = F.col("days_to_ship")
    order_count = F.col("count")
    window = Window.partitionBy("region_id", "month")

    def percentile(pct: int) -> Column:
        meets_threshold = F.col("orders_so_far") * 100 >= F.col("all_orders") * pct
        return F.min(F.when(meets_threshold, days)).alias(f"p{pct}_days")

    return (
        shipped_orders(tables)
        .groupBy("region_id", month_label(F.col("order_date")).alias("month"), days)
        .count()
        .withColumn("orders_so_far", F.sum(order_count).over(window.orderBy(days)))
        .withColumn("all_orders", F.sum(order_count).over(window))
        .groupBy("region_id", "month")
        .agg(
            F.sum(order_count).alias("total_orders"),
            *map(percentile, (50, 90, 99)),
            F.sum(F.when(days > slow_after_days, order_count).otherwise(0)).alias(
                "slow_orders"
            ),
        )
    )


def open_order_backlog(tables: SalesTables) -> DataFrame:
    """Return the end-of-day backlog of placed but unshipped orders per region.

    An order enters the backlog on its order date and leaves on its ship date. A running sum of
    these deltas avoids exploding each order into one row per open day.
    """
    intervals = materialize(
        shipped_orders(tables)
        .filter(F.col("days_to_ship") > 0)
        .join(rollups.aggregate_lines_by_order(tables.items), "order_id", "left")
        .groupBy("region_id", "order_date", "ship_date")
        .agg(F.count("*").alias("orders"), total("revenue").alias("revenue"))
    )

    def build_deltas(date_col: str, sign: int) -> DataFrame:
        delta_cols = (
            (F.col(name) * sign).alias(name) for name in ("orders", "revenue")
        )
        return intervals.select(
            "region_id", F.col(date_col).alias("backlog_date"), *delta_cols
        )

    # The default window frame includes all rows with the same date.
    cumulative_window = Window.partitionBy("region_id").orderBy("backlog_date")
    return (
        union_all(
            [
                build_deltas("order_date", 1),
                build_deltas("ship_date", -1),
                _get_oldest_open_orders(intervals),
            ]
        )
        .select(
            "region_id",
            "backlog_date",
            F.sum("orders").over(cumulative_window).alias("open_orders"),
            to_amount(F.sum("revenue").over(cumulative_window)).alias("open_revenue"),
            F.datediff("backlog_date", "order_date")
            .cast("bigint")
            .alias("oldest_days"),
        )
        .filter(F.isnotnull("oldest_days"))
    )


def _get_oldest_open_orders(intervals: DataFrame) -> DataFrame:
    """Return the `order_date` of the oldest open order for each region and day with a backlog.

    An order date becomes the oldest once all earlier orders have shipped, and remains so until all
    of its own orders have shipped.
    """
    prior_window = (
        Window.partitionBy("region_id")
        .orderBy("order_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    backlog_dates = F.sequence("oldest_from", F.date_sub("cleared", 1))
    return (
        intervals.groupBy("region_id", "order_date")
        .agg(F.max("ship_date").alias("cleared"))
        .withColumn(
            "oldest_from", F.greatest("order_date", F.max("cleared").over(prior_window))
        )
        .filter(F.col("oldest_from") < F.col("cleared"))
        .select(
            "region_id", "order_date", F.explode(backlog_dates).alias("backlog_date")
        )
    )
