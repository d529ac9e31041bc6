"""Streaming jobs that aggregate newly booked revenue by category, region and accounting day."""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

from tallyhouse.functions.dates import add_hours, utc_day, utc_hour
from tallyhouse.functions.money import AMOUNT_TYPE
from tallyhouse.operators.changes import is_complete, is_insert
from tallyhouse.operators.sequences import slice_by_sort_order, with_running_values
from tallyhouse.runtime import materialize, run_concurrently, union_all
from tallyhouse.schema import (
    DATE,
    TIMESTAMP,
    ITEMS,
    MONEY,
    ORDERS,
    STRING,
    LONG,
    struct_of,
)
from tallyhouse.sources.feeds import feed_schema
from tallyhouse.sources.stores import (
    KeyedTable,
    AppendOnlyTable,
    deduplicate_across_batches,
)
from tallyhouse.streaming.job import StreamJob

TREND_WINDOW = "24 hours"
TREND_SLIDE = "6 hours"
CLOSE_HOURS_AFTER_MIDNIGHT = 2
MATCH_WINDOW_HOURS = 1

BOOKED_CHANGE_SCHEMA = struct_of(change_id=LONG, booking_day=DATE)
BOOKED_INSERT_SCHEMA = struct_of(
    is_order=BooleanType(),
    change_id=LONG,
    changed_at=TIMESTAMP,
    order_id=LONG,
    customer_id=LONG,
    revenue=MONEY,
    booking_day=DATE,
)
WINDOW_TOTALS_SCHEMA = struct_of(
    window_start=TIMESTAMP,
    category=STRING,
    line_items=LONG,
    units_sold=LONG,
    total_revenue=AMOUNT_TYPE,
)
DAILY_TOTALS_SCHEMA = struct_of(
    booking_day=DATE,
    closed_lines=LONG,
    closed_revenue=AMOUNT_TYPE,
    late_lines=LONG,
    late_revenue=AMOUNT_TYPE,
)
HOURLY_TOTALS_SCHEMA = struct_of(
    hour_start=TIMESTAMP, region_id=LONG, line_items=LONG, total_revenue=AMOUNT_TYPE
)


class _BookingJob(StreamJob):
    """Books each change once, deduplicating against a ledger partitioned by `booking_day`."""

    identity = ("change_id",)
    remembered = BOOKED_CHANGE_SCHEMA

    def open_books(self, totals: StructType, keys: list[str]) -> None:
        """Open the deduplication ledger and the totals table."""
        spark, out_dir = self.spark, self.out_dir
        self.booked = AppendOnlyTable(
            spark, out_dir, "booked", self.remembered, "booking_day"
        )
        self.totals = KeyedTable(spark, out_dir, "totals", totals, keys)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming = batch_df.withColumn("booking_day", utc_day(F.col("changed_at")))
        new_changes = materialize(
            deduplicate_across_batches(
                incoming, [*self.identity], [self.booked], batch_id
            )
        )
        increments = self.increments(new_changes, batch_id)
        run_concurrently(
            self.spark,
            lambda: self.record(new_changes, batch_id),
            lambda: self.totals.add(increments, batch_id),
        )

    @abstractmethod
    def increments(self, new_changes: DataFrame, batch_id: int) -> DataFrame:
        """Compute the increments to the totals from the deduplicated changes."""

    def record(self, new_changes: DataFrame, batch_id: int) -> None:
        self.booked.append(new_changes, batch_id)

    def result(self) -> DataFrame:
        return self.totals.read()


class CategoryTrend(_BookingJob):
    """Aggregates inserted line items per category over a sliding event-time window."""

    name = "category_trend"

    def open_tables(self) -> None:
        self.open_books(WINDOW_TOTALS_SCHEMA, ["window_start", "category"])

    def source(self) -> DataFrame:
        inserts = self.stream_feed(ITEMS).filter(is_insert() & is_complete(ITEMS))
        return inserts.select(
            "change_id", "changed_at", "product_id", "quantity", "revenue"
        )

    def increments(self, new_changes: DataFrame, batch_id: int) -> DataFrame:
        # Pre-aggregate per slide interval so only sums are replicated into the overlapping windows.
        slide_totals = (
            new_changes.join(self.tables.products, "product_id")
            .groupBy(
                "category", F.window("changed_at", TREND_SLIDE)["start"].alias("slide")
            )
            .agg(
                F.count("*").alias("line_items"),
                F.sum("quantity").alias("units_sold"),
                F.sum("revenue").alias("total_revenue"),
            )
        )
        window_start = F.window("slide", TREND_WINDOW, TREND_SLIDE)["start"]
        return slide_totals.withColumn("window_start", window_start)


class DailyClose(_BookingJob):
    """Closes each day's inserted revenue at a cutoff and records late arrivals as adjustments."""

    name = "daily_close"

    def open_tables(self) -> None:
        self.open_books(DAILY_TOTALS_SCHEMA, ["booking_day"])
        adjustment_schema = feed_schema(ITEMS).add("booking_day", DATE)
        self.adjustments = AppendOnlyTable(
            self.spark, self.out_dir, "adjustments", adjustment_schema, "booking_day"
        )

    def source(self) -> DataFrame:
        return self.stream_feed(ITEMS).filter(is_insert() & F.isnotnull("revenue"))

    def increments(self, new_changes: DataFrame, batch_id: int) -> DataFrame:
        is_late = _is_late_arrival()
        return new_changes.select(
            "booking_day",
            F.when(~is_late, 1).alias("closed_lines"),
            F.when(~is_late, F.col("revenue")).alias("closed_revenue"),
            F.when(is_late, 1).alias("late_lines"),
            F.when(is_late, F.col("revenue")).alias("late_revenue"),
        )

    def record(self, new_changes: DataFrame, batch_id: int) -> None:
        run_concurrently(
            self.spark,
            lambda: self.booked.append(new_changes, batch_id),
            lambda: self.adjustments.append(
                new_changes.filter(_is_late_arrival()), batch_id
            ),
        )


def _is_late_arrival() -> Column:
    """Return whether a change arrived after its booking day was closed."""
    oldest_open_day = utc_day(
        add_hours(F.col("received_at"), -CLOSE_HOURS_AFTER_MIDNIGHT)
    )
    return F.col("booking_day") < oldest_open_day


class HourlyRegionRevenue(_BookingJob):
    """Matches inserted line items to inserted orders and aggregates them per hour and region.

    Either side may arrive first, and a late order can replace a line item's previous match. Each
    batch therefore computes the matches for its order IDs both with and without its own rows, and
    applies the difference to the totals.
    """

    name = "hourly_region_revenue"
    identity = ("is_order", "change_id")
    remembered = BOOKED_INSERT_SCHEMA

    def open_tables(self) -> None:
        self.open_books(HOURLY_TOTALS_SCHEMA, ["hour_start", "region_id"])

    def source(self) -> DataFrame:
        common_cols = ("change_id", "changed_at", "order_id")
        orders = self.stream_feed(ORDERS).filter(is_insert())
        lines = (
            self.stream_feed(ITEMS)
            .filter(is_insert())
            .dropna(subset=["order_id", "revenue"])
        )
        return union_all(
            [
                orders.select(
                    F.lit(True).alias("is_order"), *common_cols, "customer_id"
                ),
                lines.select(F.lit(False).alias("is_order"), *common_cols, "revenue"),
            ]
        )

    def increments(self, new_changes: DataFrame, batch_id: int) -> DataFrame:
        partition_days = F.explode(
            F.sequence(F.date_sub("booking_day", 1), F.date_add("booking_day", 1))
        )
        candidates = self.booked.around(new_changes, partition_days, batch_id)
        prior_inserts = candidates.join(
            new_changes.select("order_id").distinct(), "order_id", "left_semi"
        )
        signed_inserts = union_all(
            [
                prior_inserts.withColumn("sign", F.explode(F.lit([1, -1]))),
                new_changes.withColumn("sign", F.lit(1)),
            ]
        )
        return (
            _match_lines_to_orders(signed_inserts, ["sign", "order_id"])
            .groupBy(
                utc_hour(F.col("order.changed_at")).alias("hour_start"),
                "order.customer_id",
            )
            .agg(
                F.sum("sign").alias("line_items"),
                F.sum(F.col("sign") * F.col("revenue")).alias("total_revenue"),
            )
            .join(self.tables.customers, "customer_id", "left")
        )

    def result(self) -> DataFrame:
        return self.totals.read().filter(F.col("line_items") > 0)


def _match_lines_to_orders(inserts: DataFrame, keys: list[str]) -> DataFrame:
    """Match each line item to the earliest `order` inserted within `MATCH_WINDOW_HOURS` of it.

    This is a forward as-of join from the start of each line item's match window. Unlike a range
    join, it stays linear when one order ID has many inserts on both sides.
    """
    changed_at = F.col("changed_at")
    is_order = F.col("is_order")
    with_sort_time = inserts.withColumn(
        "place",
        F.when(is_order, changed_at).otherwise(
            add_hours(changed_at, -MATCH_WINDOW_HOURS)
        ),
    )
    sort_cols = ["place", "is_order", "change_id"]
    return with_running_values(
        slice_by_sort_order(with_sort_time, *keys, *sort_cols),
        keys,
        sort_cols,
        previous={"order": F.when(is_order, F.struct(changed_at, "customer_id"))},
        descending=True,
    ).filter(
        ~is_order
        & (F.col("order.changed_at") <= add_hours(changed_at, MATCH_WINDOW_HOURS))
    )


def stream_category_trend(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Aggregate newly booked revenue per category over a sliding 24-hour window."""
    return CategoryTrend(spark, data_dir, out_dir).run(every)


def stream_daily_close(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Close each day's booked revenue at 02:00 UTC and record late arrivals as adjustments."""
    return DailyClose(spark, data_dir, out_dir).run(every)


def stream_hourly_region_revenue(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Join the line item and order feeds and aggregate booked revenue per hour and region."""
    return HourlyRegionRevenue(spark, data_dir, out_dir).run(every)
