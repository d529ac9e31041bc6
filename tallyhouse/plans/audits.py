"""Data quality jobs that check the sales tables for constraint violations and incorrect amounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.analytics import audits, quality
from tallyhouse.runtime import (
    resolve_output_folder,
    scratch_scope,
    run_concurrently,
    union_all,
)
from tallyhouse.sources.feeds import FEED_NAMES, read_feed
from tallyhouse.sources.formats import write_datasets
from tallyhouse.sources.tables import load_tables, write_tables


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each of the five tables."""
    return quality.table_counts(load_tables(spark, data_dir))


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report violations of every primary key, not-null and foreign key constraint."""
    return quality.check_constraints(load_tables(spark, data_dir))


def label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map variant spellings of segments, categories and statuses to their canonical labels."""
    return quality.label_variants(load_tables(spark, data_dir))


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, incomplete and late changes per feed and day, to see when a day is final."""
    return union_all(
        quality.feed_health(read_feed(spark, data_dir, table), table).select(
            F.lit(name).alias("feed"), "*"
        )
        for table, name in FEED_NAMES.items()
    )


def quarantine_orphans(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write orphan rows to `quarantine` and the rest to `clean`; return the quarantined rows."""
    folder = resolve_output_folder(spark, out_dir)
    with scratch_scope(spark):
        clean, orphans = quality.split_orphans(load_tables(spark, data_dir))
        orphans_by_name = {table.name: df for table, df in orphans.items()}
        _, quarantine = run_concurrently(
            spark,
            lambda: write_tables(clean, f"{folder}/clean"),
            lambda: write_datasets(orphans_by_name, f"{folder}/quarantine"),
        )
    return union_all(
        quarantine[table.name].select(
            F.lit(table.name).alias("table_name"),
            F.col(table.key).alias("row_id"),
            "reason",
        )
        for table in orphans
    )


def line_revenue_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find line items whose revenue does not match their list price, quantity and discount."""
    return audits.line_revenue_audit(load_tables(spark, data_dir))


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue excluded from the reports by each type of foreign key violation."""
    return audits.revenue_reconciliation(load_tables(spark, data_dir))


def net_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue as reported, and net of cancelled, returned and pending orders."""
    return audits.net_revenue(load_tables(spark, data_dir))


def duplicate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate orders resubmitted under a different id, and the revenue they add."""
    return audits.duplicate_orders(load_tables(spark, data_dir))
