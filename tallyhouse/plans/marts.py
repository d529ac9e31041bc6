"""Jobs that publish denormalized tables for BI tools, partitioned by order month."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.analytics import marts
from tallyhouse.runtime import resolve_output_folder
from tallyhouse.schema import SalesTables
from tallyhouse.sources.formats import replace_partition, write_partitioned
from tallyhouse.sources.stores import UNDATED
from tallyhouse.sources.tables import load_tables


def order_totals_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    month: str | None = None,
) -> DataFrame:
    """Publish one row per order with its line item totals, and return the full table.

    If `month` is set (`yyyy-MM` or `undated`), only that partition is rebuilt.
    """
    tables = load_tables(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir)
    if month is None:
        return write_partitioned(
            marts.order_mart(tables), folder, "order_totals", "month"
        )
    if month == UNDATED:
        return replace_partition(
            marts.order_mart(tables), folder, "order_totals", "month", None
        )
    if not re.fullmatch("[0-9]{4}-[0-9]{2}", month):
        raise ValueError(f"A month is yyyy-MM or {UNDATED!r}, not {month!r}.")
    # Filter on the raw string column: parsing the date first would prevent predicate pushdown.
    orders = tables.orders.filter(F.col("order_date").startswith(month))
    df = marts.order_mart(SalesTables.of(sales_orders=orders, order_items=tables.items))
    return replace_partition(df, folder, "order_totals", "month", month)


def line_fact_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish and return line items enriched with order, customer, region and product columns."""
    df = marts.line_mart(load_tables(spark, data_dir))
    folder = resolve_output_folder(spark, out_dir)
    return write_partitioned(df, folder, "line_facts", "month").drop("month")
