"""Jobs that build the standard reports and dashboard data from a folder of sales tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics import dashboard, reports
from tallyhouse.sources.tables import load_tables


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, order count and average line item value per month."""
    return reports.monthly_revenue(load_tables(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return the top `n` products by revenue, with units sold and average discount."""
    return reports.top_products(load_tables(spark, data_dir), n)


def regional_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count, buyer count, revenue and revenue share per region."""
    return reports.regional_sales(load_tables(spark, data_dir))


def category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, units sold and revenue share per product category."""
    return reports.category_revenue(load_tables(spark, data_dir))


def segment_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order count, buyer count, revenue and revenue per order by customer segment."""
    return reports.segment_kpis(load_tables(spark, data_dir))


def mom_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return month-over-month revenue growth."""
    return reports.mom_growth(load_tables(spark, data_dir))


def running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative revenue by month."""
    return reports.running_total(load_tables(spark, data_dir))


def region_product_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the products sold in each region by their revenue in that region."""
    return reports.region_product_rank(load_tables(spark, data_dir))


def top_customers(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return the top `n` customers by revenue, including ties."""
    return reports.top_customers(load_tables(spark, data_dir), n)


def discount_impact(
    spark: SparkSession, data_dir: str, edges: Sequence[float] = (0.10, 0.20)
) -> DataFrame:
    """Return line item count, revenue and revenue per unit for each discount band."""
    return reports.discount_impact(load_tables(spark, data_dir), edges)


def quarterly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and order count per calendar quarter."""
    return reports.quarterly_revenue(load_tables(spark, data_dir))


def shipping_days_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average days from order to shipment per region."""
    return reports.shipping_days_by_region(load_tables(spark, data_dir))


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total revenue, order count, revenue per order, and the top region and category."""
    return dashboard.kpi_summary(load_tables(spark, data_dir))


def kpi_scorecards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's four formatted KPI scorecards."""
    return dashboard.kpi_scorecards(load_tables(spark, data_dir))


def revenue_trend(spark: SparkSession, data_dir: str, periods: int = 3) -> DataFrame:
    """Return monthly revenue with its trailing moving average."""
    return dashboard.revenue_trend(load_tables(spark, data_dir), periods)


def category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's revenue share with a chart label."""
    return dashboard.category_mix(load_tables(spark, data_dir))


def product_leaderboard(spark: SparkSession, data_dir: str, n: int = 8) -> DataFrame:
    """Return the top `n` products with short names, chart series and dollar labels."""
    return dashboard.product_leaderboard(load_tables(spark, data_dir), n)


def region_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return regions in ascending revenue order, with compact dollar and share labels."""
    return dashboard.region_leaderboard(load_tables(spark, data_dir))
