"""A streaming job that tracks each new order until it is shipped, cancelled or overdue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    add_hours,
    utc_day_number,
)
from tallyhouse.operators.changes import is_delete, is_insert
from tallyhouse.runtime import materialize, run_concurrently, union_all
from tallyhouse.schema import TIMESTAMP, ORDERS, STRING, LONG, struct_of
from tallyhouse.sources.stores import KeyedTable, AppendOnlyTable
from tallyhouse.streaming.job import StreamJob

SHIPPING_SLA_HOURS = 168

# `placed_at` is set on changes that place an order, and `ending` on changes that close one.
MILESTONE_SCHEMA = struct_of(
    order_id=LONG,
    change_id=LONG,
    changed_at=TIMESTAMP,
    placed_at=TIMESTAMP,
    ending=STRING,
    day_number=LONG,
)
OUTCOME_SCHEMA = struct_of(
    order_id=LONG, placed_at=TIMESTAMP, outcome=STRING, closed_at=TIMESTAMP
)


class ShippingMonitor(StreamJob):
    """Tracks each order's outcome: `shipped`, `cancelled`, `overdue` or still `open`.

    Deadlines are checked against event time: the latest `changed_at` seen so far. A late insert
    can move a deadline, so all milestones are retained, partitioned by day. Each batch reclassifies
    the orders it references and those whose deadline has passed since the previous batch.
    """

    name = "shipping_watch"

    def open_tables(self) -> None:
        self.milestones = AppendOnlyTable(
            self.spark, self.out_dir, "milestones", MILESTONE_SCHEMA, "day_number"
        )
        self.outcomes = KeyedTable(
            self.spark, self.out_dir, "outcomes", OUTCOME_SCHEMA, ["order_id"]
        )

    def source(self) -> DataFrame:
        status = F.col("status")
        changed_at = F.col("changed_at")
        terminal_status = F.when(is_delete() | (status == "Cancelled"), "cancelled")
        return self.stream_feed(ORDERS).select(
            "order_id",
            "change_id",
            changed_at,
            F.when(is_insert(), changed_at).alias("placed_at"),
            terminal_status.when(status == "Completed", "shipped").alias("ending"),
            utc_day_number(changed_at).alias("day_number"),
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        max_event_micros = batch_df.agg(F.max(F.unix_micros("changed_at"))).first()[0]
        if max_event_micros is None:
            return
        # Orders placed before `cutoff` (epoch microseconds) are past their deadline.
        batch_cutoff = max_event_micros - SHIPPING_SLA_HOURS * MICROS_PER_HOUR
        prev_cutoff = self.outcomes.note.get("due", batch_cutoff)
        cutoff = max(prev_cutoff, batch_cutoff)
        new_milestones = batch_df.dropna(how="all", subset=["placed_at", "ending"])
        orders = self._placed(
            new_milestones.unionByName(self._lapsed(prev_cutoff, cutoff, batch_id))
        )
        outcomes = _classify_outcomes(
            orders,
            new_milestones.unionByName(self._in_their_time(orders, batch_id)),
            cutoff,
        )
        run_concurrently(
            self.spark,
            lambda: self.milestones.append(new_milestones, batch_id),
            lambda: self.outcomes.upsert(outcomes, due=cutoff),
        )

    def result(self) -> DataFrame:
        return self.outcomes.read()

    def _lapsed(self, prev_due: int, due: int, batch_id: int) -> DataFrame:
        """Return previously stored inserts whose deadline has passed since the last batch."""
        partition_days = range(prev_due // MICROS_PER_DAY, due // MICROS_PER_DAY + 1)
        prior_milestones = self.milestones.earlier(map(str, partition_days), batch_id)
        return prior_milestones.filter(
            F.unix_micros("placed_at").between(prev_due, due)
        )

    def _placed(self, milestones: DataFrame) -> DataFrame:
        """Return the earliest `placed_at` of each order in `milestones` that has a known insert."""
        min_placed_at = F.min("placed_at").alias("placed_at")
        affected_orders = milestones.groupBy("order_id").agg(min_placed_at)
        placements = union_all([affected_orders, self.outcomes.lookup(affected_orders)])
        return materialize(
            placements.groupBy("order_id")
            .agg(min_placed_at)
            .filter(F.isnotnull("placed_at"))
        )

    def _in_their_time(self, orders: DataFrame, batch_id: int) -> DataFrame:
        """Read earlier batches' milestones from the partitions covering the orders' SLA windows."""
        partition_days = F.explode(
            F.sequence(*map(utc_day_number, (F.col("placed_at"), _deadline())))
        )
        return self.milestones.around(orders, partition_days, batch_id)


def _deadline() -> Column:
    return add_hours(F.col("placed_at"), SHIPPING_SLA_HOURS)


def _classify_outcomes(orders: DataFrame, milestones: DataFrame, due: int) -> DataFrame:
    """Classify each order by its first closing event between `placed_at` and its deadline."""
    closing_events = (
        milestones.filter(F.isnotnull("ending"))
        .select(
            "order_id", F.struct("changed_at", "change_id", "ending").alias("closing")
        )
        .join(orders, "order_id")
        .filter(F.col("closing.changed_at").between(F.col("placed_at"), _deadline()))
    )
    first_closing_event = F.min("closing")
    pending_status = F.when(F.unix_micros("placed_at") < due, "overdue").otherwise(
        "open"
    )
    return (
        union_all([orders, closing_events])
        .groupBy("order_id", "placed_at")
        .agg(
            F.coalesce(first_closing_event["ending"], pending_status).alias("outcome"),
            first_closing_event["changed_at"].alias("closed_at"),
        )
    )


def stream_shipping_watch(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track each new order in the feed and flag those not shipped within seven days."""
    return ShippingMonitor(spark, data_dir, out_dir).run(every)
