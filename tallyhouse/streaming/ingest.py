"""Streaming jobs that ingest a change feed or merge it into its target table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.dates import utc_day
from tallyhouse.operators.changes import CHANGE_TYPES, is_complete, is_delete
from tallyhouse.runtime import materialize, run_concurrently, union_all
from tallyhouse.schema import CUSTOMERS, DATE, ITEMS, STRING
from tallyhouse.sources.feeds import feed_schema
from tallyhouse.sources.replicas import Replica
from tallyhouse.sources.stores import AppendOnlyTable, deduplicate_across_batches
from tallyhouse.streaming.job import StreamJob


class ItemIngest(StreamJob):
    """Ingests each line item change exactly once and quarantines invalid ones with a reason.

    Output is partitioned by day. A redelivered change has the same `changed_at`, so deduplication
    only scans that day's partitions.
    """

    name = "item_ingest"

    def open_tables(self) -> None:
        accepted_schema = feed_schema(ITEMS).add("change_day", DATE)
        quarantine_schema = (
            feed_schema(ITEMS).add("reason", STRING).add("change_day", DATE)
        )
        self.accepted = AppendOnlyTable(
            self.spark, self.out_dir, "accepted", accepted_schema, "change_day"
        )
        self.quarantine = AppendOnlyTable(
            self.spark, self.out_dir, "quarantine", quarantine_schema, "change_day"
        )

    def source(self) -> DataFrame:
        return self.stream_feed(ITEMS).withColumn(
            "change_day", utc_day(F.col("changed_at"))
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        known_products = self.tables.products.select(
            "product_id", F.lit(True).alias("stocked")
        )
        is_unknown_product = F.isnotnull("product_id") & F.isnull("stocked")
        reason = (
            F.when(~F.col("change_type").isin(*CHANGE_TYPES), "bad_type")
            .when(~is_complete(ITEMS), "missing")
            .when(~is_delete() & is_unknown_product, "unknown_product")
        )
        # Deduplicate against both tables, since products may have changed after the first delivery.
        new_changes = deduplicate_across_batches(
            batch_df, ["change_id"], [self.accepted, self.quarantine], batch_id
        )
        validated = materialize(
            new_changes.join(known_products, "product_id", "left").withColumn(
                "reason", reason
            )
        )
        run_concurrently(
            self.spark,
            lambda: self.accepted.append(
                validated.filter(F.isnull("reason")), batch_id
            ),
            lambda: self.quarantine.append(
                validated.filter(F.isnotnull("reason")), batch_id
            ),
        )

    def result(self) -> DataFrame:
        return union_all([self.accepted.read(), self.quarantine.read()]).select(
            "change_id",
            F.coalesce("reason", F.lit("accepted")).alias("outcome"),
            "change_day",
            "change_type",
            "item_id",
            "revenue",
        )


class CustomerUpsert(StreamJob):
    """Merges changes into a stored customer table and quarantines those that lack a name."""

    name = "customer_upsert"

    def open_tables(self) -> None:
        self.customers = Replica(self.tables.customers, CUSTOMERS, self.out_dir)

    def source(self) -> DataFrame:
        return self.stream_feed(CUSTOMERS)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.customers.merge(batch_df)

    def result(self) -> DataFrame:
        return self.customers.rows()


def stream_item_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Ingest deduplicated line item changes into daily partitions, quarantining invalid ones."""
    return ItemIngest(spark, data_dir, out_dir).run(every)


def stream_customer_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Merge the customer change feed into a stored customer table."""
    return CustomerUpsert(spark, data_dir, out_dir).run(every)
