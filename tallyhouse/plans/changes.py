"""Batch jobs that apply change feeds incrementally, avoiding a full reload of tables and reports.

Use the same output folder on every run: the jobs resume from the state stored there.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics import history
from tallyhouse.plans.restatement import RestatedReport
from tallyhouse.runtime import resolve_output_folder, scratch_scope, run_concurrently
from tallyhouse.schema import CUSTOMERS, ITEMS, ORDERS
from tallyhouse.sources.feeds import FeedProgress, read_feed
from tallyhouse.sources.formats import write_dataset
from tallyhouse.sources.replicas import Replica
from tallyhouse.sources.tables import load_tables


def customer_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each customer's region and segment."""
    customers = load_tables(spark, data_dir).customers
    with scratch_scope(spark):
        versions = history.customer_history(
            customers, read_feed(spark, data_dir, CUSTOMERS)
        )
        return write_dataset(
            versions, resolve_output_folder(spark, out_dir), "customer_history"
        )


def regional_sales_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales attributed to each customer's region as of the order date."""
    changes = read_feed(spark, data_dir, CUSTOMERS)
    return history.regional_sales_as_of(load_tables(spark, data_dir), changes)


def merge_order_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Merge the order change feed into the orders replica and return the merged table.

    Pending arrival days are processed chronologically, in up to `batches` batches.
    """
    folder = f"{resolve_output_folder(spark, out_dir)}/merged_orders"
    replica, progress = run_concurrently(
        spark,
        lambda: Replica(load_tables(spark, data_dir).orders, ORDERS, folder),
        lambda: FeedProgress(spark, data_dir, ORDERS, folder),
    )
    batch_size = max(math.ceil(len(progress.pending) / batches), 1)
    for start in range(0, len(progress.pending), batch_size):
        days = progress.pending[start : start + batch_size]
        with scratch_scope(spark):
            replica.merge(progress.on(days))
        progress.mark_taken(days)
    return replica.rows()


def incremental_monthly_revenue(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge order and item changes, and return restated monthly revenue with its deltas."""
    folder = f"{resolve_output_folder(spark, out_dir)}/restated_revenue"
    report, order_feed, item_feed = run_concurrently(
        spark,
        lambda: RestatedReport(load_tables(spark, data_dir), folder),
        lambda: FeedProgress(spark, data_dir, ORDERS, folder),
        lambda: FeedProgress(spark, data_dir, ITEMS, folder),
    )
    if order_feed.pending or item_feed.pending:
        with scratch_scope(spark):
            report.apply(
                order_feed.on(order_feed.pending), item_feed.on(item_feed.pending)
            )
        for feed in (order_feed, item_feed):
            feed.mark_taken(feed.pending)
    return report.with_changes()
