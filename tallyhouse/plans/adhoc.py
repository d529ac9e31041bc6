"""SQL jobs for running the report script and analysts' ad hoc queries."""

from __future__ import annotations

from collections.abc import Mapping
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse import files
from tallyhouse.analytics.quality import row_counts
from tallyhouse.analytics.views import (
    register_views,
    materialize_report_views,
    run_statements,
)
from tallyhouse.functions.money import AMOUNT_TYPE
from tallyhouse.runtime import map_concurrently, resolve_output_folder, union_all
from tallyhouse.schema import LONG
from tallyhouse.sources.formats import write_dataset
from tallyhouse.sources.tables import load_tables

# Example query joining a table, a rollup and a report: monthly revenue by order status.
REVENUE_BY_STATUS = """
SELECT monthly.month, status, orders, revenue,
       per(100 * revenue, monthly.total_revenue)::DECIMAL(38, 1) AS month_share_pct
FROM (
  SELECT left(order_day::STRING, 7) AS month, status, count(*) AS orders, sum(revenue) AS revenue
  FROM sales_by_order JOIN sales_orders USING (order_id)
  GROUP BY ALL
) AS by_status
JOIN monthly_revenue AS monthly ON by_status.month <=> monthly.month
ORDER BY month, status
"""


def sql_report_script(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the twelve SQL reports, register them as views, and return their row counts."""
    register_views(load_tables(spark, data_dir))
    return row_counts(materialize_report_views(spark), "report")


def user_sql_over_views(
    spark: SparkSession,
    data_dir: str,
    statement: str = REVENUE_BY_STATUS,
    parameters: Mapping[str, object] | None = None,
    orders_as: str | None = None,
) -> DataFrame:
    """Run a SQL `statement`, with optional `:named` parameters, over the tables and reports."""
    register_views(load_tables(spark, data_dir), orders_as)
    return spark.sql(statement, args=dict(parameters or {}))


def sql_file_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the weekly review SQL file, write its results, and return their union.

    Use the `sql_file` command to run any other file.
    """
    script = (
        resources.files(__package__).joinpath("weekly_review.sql").read_text("utf-8")
    )
    register_views(load_tables(spark, data_dir), "orders")
    try:
        results = write_query_results(
            spark, script, resolve_output_folder(spark, out_dir), format="parquet"
        )
    finally:
        spark.catalog.dropTempView("orders")
    return union_all(
        rows.select(
            F.lit(statement_no).cast(LONG).alias("statement_no"),
            "label",
            F.col("amount").cast(AMOUNT_TYPE),
        )
        for statement_no, rows in results.items()
    )


def write_query_results(
    spark: SparkSession,
    script: str,
    folder: str,
    parameters: Mapping[str, object] | None = None,
    format: str = "csv",
) -> dict[int, DataFrame]:
    """Run a script, write each query result as `statement_<number>`, and return them by number.

    The previous run's outputs are truncated first, so the folder never mixes two runs, even if the
    script now has fewer statements or fails partway through.
    """
    state = files.JobStateStore(spark, f"{folder}/_results")
    empty_df = spark.range(0).toDF("no_result")

    def write(rows: DataFrame, statement_no: int, format: str) -> DataFrame:
        return write_dataset(rows, folder, f"statement_{statement_no:d}", format)

    def record_and_write(statement_no: int, rows: DataFrame) -> DataFrame:
        if not rows.columns:
            return rows
        state.save(written=[*state.get("written"), (statement_no, format)])
        return write(_deduplicate_column_names(rows), statement_no, format)

    map_concurrently(
        spark, lambda output: write(empty_df, *output), state.get("written", ())
    )
    state.save(written=[])
    results = enumerate(run_statements(spark, script, parameters, record_and_write), 1)
    return {statement_no: rows for statement_no, rows in results if rows.columns}


def _deduplicate_column_names(rows: DataFrame) -> DataFrame:
    """Suffix duplicate column names with their position, since output files need unique names."""
    names: list[str] = []
    for position, name in enumerate(rows.columns, 1):
        while name.lower() in map(str.lower, names):
            name = f"{name}_{position}"
        names.append(name)
    return rows.toDF(*names)
