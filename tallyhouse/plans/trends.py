"""Revenue trend, pricing and shipping analytics jobs that run on a folder of sales tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics import pricing, shipping, trends
from tallyhouse.sources.tables import load_tables


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of revenue, orders and buyers by year, region, segment and category."""
    return trends.revenue_cube(load_tables(spark, data_dir))


def category_yoy_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue per category with year-over-year growth and year-to-date totals."""
    return trends.category_yoy_growth(load_tables(spark, data_dir))


def product_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue growth, running total and trailing moving average per product."""
    return trends.product_monthly_trend(load_tables(spark, data_dir))


def daily_region_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily revenue per region, with trailing 7-day and 28-day totals."""
    return trends.daily_region_revenue(load_tables(spark, data_dir))


def unusual_sales_days(
    spark: SparkSession, data_dir: str, deviations: float = 4.0
) -> DataFrame:
    """Detect outliers in daily orders per region, relative to the same weekday in prior weeks."""
    return trends.unusual_sales_days(
        load_tables(spark, data_dir), deviations=deviations
    )


def top_products_per_category_quarter(
    spark: SparkSession, data_dir: str, n: int = 3
) -> DataFrame:
    """Return the top `n` products per category and quarter, with their previous-quarter rank."""
    return trends.top_products_per_category_quarter(load_tables(spark, data_dir), n)


def price_volume_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose yearly revenue change per category into volume, price, new and lost products."""
    return pricing.price_volume_bridge(load_tables(spark, data_dir))


def discount_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue lost to discounts and manual price overrides, relative to list price."""
    return pricing.discount_cost(load_tables(spark, data_dir))


def shipping_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact median and upper percentiles of shipping days per region and month."""
    return shipping.shipping_percentiles(load_tables(spark, data_dir))


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and value of unshipped orders per region and day."""
    return shipping.open_order_backlog(load_tables(spark, data_dir))
