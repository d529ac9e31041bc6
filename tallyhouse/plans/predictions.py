"""Jobs that fit models to a folder of sales tables.

Jobs that accept `held_out` exclude that many trailing days from training, for backtesting. Set
`held_out` to 0 to train on all the data and predict future periods.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models import clusters, forecast, loyalty, recommendations, regression
from tallyhouse.sources.tables import load_tables


def revenue_forecast(
    spark: SparkSession, data_dir: str, held_out: int = 28, estimate: str = "median"
) -> DataFrame:
    """Forecast daily revenue per region four weeks ahead, as a `median` or `mean` estimate."""
    tables = load_tables(spark, data_dir)
    return forecast.revenue_forecast(tables, held_out=held_out, estimate=estimate)


def customer_clusters(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Cluster customers by behaviour, for comparison with their assigned segments."""
    return clusters.customer_clusters(load_tables(spark, data_dir), k)


def repeat_purchase_model(
    spark: SparkSession, data_dir: str, held_out: int = 90
) -> DataFrame:
    """Predict each customer's probability of ordering again within 90 days."""
    return loyalty.repeat_purchase_model(
        load_tables(spark, data_dir), held_out=held_out
    )


def customer_lifetime_value(
    spark: SparkSession, data_dir: str, years: int = 5
) -> DataFrame:
    """Estimate each buyer's expected future revenue and rank buyers by it."""
    return loyalty.customer_lifetime_value(load_tables(spark, data_dir), years)


def product_recommendations(
    spark: SparkSession, data_dir: str, held_out: int = 90
) -> DataFrame:
    """Recommend five products each buyer has not yet purchased, excluding best sellers."""
    purchases = recommendations.training_purchases(
        load_tables(spark, data_dir), held_out
    )
    return recommendations.recommend(purchases)


def discount_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of discounts on quantity ordered, per category."""
    return regression.discount_response(load_tables(spark, data_dir))


def shipping_days_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict shipping days by region, segment and weekday, for delivery estimates."""
    return regression.shipping_days_model(load_tables(spark, data_dir))
