"""Approximate analytics on a folder of sales tables, trading a small, known error for speed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics import estimates
from tallyhouse.runtime import resolve_output_folder
from tallyhouse.schema import ITEMS, ORDERS
from tallyhouse.sources.formats import write_dataset
from tallyhouse.sources.tables import load_tables, write_tables


def approx_unique_customers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write sketches by category and month, and use them to estimate distinct buyers per period."""
    sketches = estimates.buyer_sketches(load_tables(spark, data_dir))
    stored = write_dataset(
        sketches, resolve_output_folder(spark, out_dir), "buyer_sketches"
    )
    return estimates.approx_unique_customers(stored)


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of order value per segment and year."""
    return estimates.approx_order_value_quantiles(load_tables(spark, data_dir))


def approx_best_sellers(
    spark: SparkSession, data_dir: str, min_share: float = 0.002
) -> DataFrame:
    """Return the most frequent products across line items, with approximate counts."""
    return estimates.approx_best_sellers(load_tables(spark, data_dir).items, min_share)


def sampled_revenue_estimate(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    share: float = 0.1,
    seed: int = 42,
) -> DataFrame:
    """Write a reproducible sample of complete orders and estimate monthly revenue from it."""
    tables = load_tables(spark, data_dir)
    sample = estimates.sample_orders(tables, share, seed)
    stored = write_tables(
        sample, f"{resolve_output_folder(spark, out_dir)}/sample", only=(ORDERS, ITEMS)
    )
    return estimates.estimate_monthly_revenue(tables, stored, share)
