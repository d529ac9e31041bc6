"""Jobs that generate synthetic data sized to match a real dataset, for demos and load tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.analytics import quality
from tallyhouse.runtime import resolve_output_folder, union_all
from tallyhouse.schema import TABLES
from tallyhouse.sources import synthetic
from tallyhouse.sources.tables import load_tables, write_tables


def generate_customers(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Generate synthetic customers, matching the input's customer count."""
    return synthetic.generate_customers(
        spark, load_tables(spark, data_dir).customers.count(), seed
    )


def generate_orders(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Generate synthetic orders spanning two years, matching the input's order count."""
    tables = load_tables(spark, data_dir)
    order_count = tables.orders.count()
    customer_count = tables.customers.count()
    return synthetic.generate_orders(spark, order_count, customer_count, seed=seed)


def generate_order_items(
    spark: SparkSession, data_dir: str, seed: int = 42
) -> DataFrame:
    """Generate priced synthetic line items from the input's orders and product catalogue."""
    tables = load_tables(spark, data_dir)
    return synthetic.generate_order_items(tables.orders, tables.products, seed)


def generate_demo_dataset(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    customers: int | None = None,
    orders: int | None = None,
    seed: int = 42,
) -> DataFrame:
    """Write a complete synthetic dataset and return its row and constraint violation counts.

    `customers` and `orders` default to the row counts of the corresponding input tables.
    """
    source = load_tables(spark, data_dir)
    generated = synthetic.generate_tables(
        spark,
        customers=source.customers.count() if customers is None else customers,
        orders=source.orders.count() if orders is None else orders,
        seed=seed,
    )
    stored = write_tables(generated, resolve_output_folder(spark, out_dir))
    metrics = union_all(
        [quality.table_profiles(stored), quality.check_constraints(stored)]
    )
    row_counts = (
        F.max(F.when(F.col("table_name") == table.name, F.col("row_count"))).alias(
            table.key.replace("_id", "_rows")
        )
        for table in TABLES
    )
    return metrics.agg(
        *row_counts, (F.sum("null_cells") + F.sum("violations")).alias("violations")
    )
