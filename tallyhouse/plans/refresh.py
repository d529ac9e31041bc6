"""Routine refresh jobs that reload the tables, export the reports and publish the dashboard.

Each job overwrites its output, so rerunning after an interruption leaves no stale or duplicate data.
Inside the output folder, tables go to `tables`, reports to `reports` and panel data to `dashboard`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.analytics import dashboard, quality
from tallyhouse.analytics.reports import EXPORTED_REPORTS, Report, get_reports_by_name
from tallyhouse.analytics.rollups import SharedRollups
from tallyhouse.functions.money import AMOUNT_TYPE, total
from tallyhouse.runtime import (
    map_concurrently,
    resolve_output_folder,
    scratch_scope,
    run_concurrently,
    union_all,
)
from tallyhouse.schema import SalesTables
from tallyhouse.sources.formats import write_csv_file, write_dataset
from tallyhouse.sources.replicas import sync_replicas
from tallyhouse.sources.tables import load_tables, write_tables

REVENUE_COLUMNS = ("total_revenue", "revenue", "monthly_revenue", "quarterly_revenue")
DASHBOARD_DATA = {"kpi_summary": dashboard.kpi_summary, **dashboard.PANELS}

# Maps each revenue breakdown report to its label column.
BREAKDOWNS = {
    "monthly_revenue": "month",
    "segment_kpis": "segment",
    "regional_sales": "region_name",
    "category_revenue": "category",
}


def full_refresh_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reload all five tables, then rebuild the reports, KPI summary and dashboard."""
    return run_pipeline(
        load_tables(spark, data_dir), resolve_output_folder(spark, out_dir)
    )


def feed_refresh_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply pending changes from all three feeds, then republish the reports and dashboard.

    Run this daily between full refreshes, always with the same output folder. It writes the tables
    and rejected changes to `live_tables`, Parquet reports to `reports`, and one CSV file per report
    to `exports`. It returns revenue by month, segment, region and category.
    """
    folder = resolve_output_folder(spark, out_dir)
    reports = get_reports_by_name()
    tables = SharedRollups(sync_replicas(spark, data_dir, f"{folder}/live_tables"))

    def export_report(name: str) -> None:
        write_csv_file(reports[name](tables), f"{folder}/exports", name)

    with scratch_scope(spark):
        published, *_ = run_concurrently(
            spark,
            lambda: _publish_reports(tables, reports, f"{folder}/reports", "parquet"),
            lambda: _publish_reports(
                tables, DASHBOARD_DATA, f"{folder}/dashboard", "parquet"
            ),
            lambda: map_concurrently(spark, export_report, reports),
        )
    return union_all(
        published[name].withColumns({"report": F.lit(name), "label": F.col(label_col)})
        for name, label_col in BREAKDOWNS.items()
    ).select("report", "label", "total_revenue", "total_orders")


def reload_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    input_format: str = "parquet",
) -> DataFrame:
    """Overwrite the five stored tables and return control totals for the written data."""
    tables = load_tables(spark, data_dir, input_format)
    return quality.table_profiles(
        _validate_and_write_tables(tables, resolve_output_folder(spark, out_dir))
    )


def export_report_bundle(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    names: Sequence[str] = EXPORTED_REPORTS,
) -> DataFrame:
    """Export the named reports as CSV and return each export's row count and total revenue."""
    tables = SharedRollups(load_tables(spark, data_dir))
    folder = resolve_output_folder(spark, out_dir)
    with scratch_scope(spark):
        exports = _publish_reports(
            tables, get_reports_by_name(names), f"{folder}/reports", "csv"
        )

    def compute_control_totals(name: str, df: DataFrame) -> DataFrame:
        revenue_col = next(
            (column for column in REVENUE_COLUMNS if column in df.columns), None
        )
        return df.agg(
            F.lit(name).alias("report"),
            F.count("*").alias("row_count"),
            (
                total(revenue_col) if revenue_col else F.lit(None).cast(AMOUNT_TYPE)
            ).alias("revenue_sum"),
        )

    return union_all(compute_control_totals(name, df) for name, df in exports.items())


def dashboard_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the data for all five dashboard panels and return the plotted items.

    Each table's files are listed once and the rollups are computed once, so all panels reflect a
    consistent snapshot of the tables.
    """
    tables = SharedRollups(load_tables(spark, data_dir))
    folder = f"{resolve_output_folder(spark, out_dir)}/dashboard"
    with scratch_scope(spark):
        panels = _publish_reports(tables, dashboard.PANELS, folder, "parquet")
        return write_dataset(
            dashboard.plotted_items(tables, panels), folder, "plotted_items"
        )


def run_pipeline(tables: SalesTables, out_dir: str) -> DataFrame:
    """Run a full refresh on tables from any source and return row counts per published dataset."""
    spark = tables.items.sparkSession
    stored = SharedRollups(_validate_and_write_tables(tables, out_dir))
    with scratch_scope(spark):
        exports, panels = run_concurrently(
            spark,
            lambda: _publish_reports(
                stored, get_reports_by_name(), f"{out_dir}/reports", "csv"
            ),
            lambda: _publish_reports(
                stored, DASHBOARD_DATA, f"{out_dir}/dashboard", "parquet"
            ),
        )
    return quality.row_counts({**exports, **panels}, "dataset")


def _validate_and_write_tables(tables: SalesTables, out_dir: str) -> SalesTables:
    quality.require_loadable(tables)
    return write_tables(tables, f"{out_dir}/tables")


def _publish_reports(
    tables: SalesTables, reports: Mapping[str, Report], folder: str, format: str
) -> dict[str, DataFrame]:
    """Build and write reports concurrently, and return the written datasets by name."""

    def publish_report(name: str) -> DataFrame:
        return write_dataset(reports[name](tables), folder, name, format)

    return dict(
        zip(
            reports,
            map_concurrently(tables.items.sparkSession, publish_report, reports),
        )
    )
