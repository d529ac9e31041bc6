"""Customer analytics jobs that run on a folder of sales tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics import customers, identity
from tallyhouse.sources.tables import load_tables


def customer_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all buyers by revenue to show revenue concentration."""
    return customers.customer_pareto(load_tables(spark, data_dir))


def customer_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's order sequence with cumulative revenue and days between orders."""
    return customers.customer_running_total(load_tables(spark, data_dir))


def top_customers_per_region_year(
    spark: SparkSession, data_dir: str, n: int = 10
) -> DataFrame:
    """Return the top `n` customers per region and year, with their revenue share."""
    return customers.top_customers_per_region_year(load_tables(spark, data_dir), n)


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return customers.customer_rfm(load_tables(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer retention and revenue for cohorts defined by first-purchase month."""
    return customers.cohort_retention(load_tables(spark, data_dir))


def new_vs_returning_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue from new, retained and reactivated customers."""
    return customers.new_vs_returning_revenue(load_tables(spark, data_dir))


def rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct buyers over trailing 30-, 90- and 365-day windows for each day."""
    return customers.rolling_active_customers(load_tables(spark, data_dir))


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that belong to the same buyer and compute each group's revenue."""
    return identity.customer_identity_groups(load_tables(spark, data_dir))
