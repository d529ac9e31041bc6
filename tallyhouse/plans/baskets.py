"""Market basket analysis jobs over the order line items in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.analytics import affinity
from tallyhouse.operators.baskets import Baskets
from tallyhouse.sources.tables import load_tables


def product_pairs(spark: SparkSession, data_dir: str, min_orders: int = 3) -> DataFrame:
    """Return co-purchased product pairs with confidence and lift, for cross-selling."""
    return affinity.product_pairs(
        Baskets(load_tables(spark, data_dir).items), min_orders
    )


def frequent_product_sets(
    spark: SparkSession, data_dir: str, min_orders: int = 5, min_share: float = 0.001
) -> DataFrame:
    """Return frequent itemsets of any size as candidates for product bundles."""
    return affinity.frequent_product_sets(
        load_tables(spark, data_dir).items, min_orders, min_share
    )


def product_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's centrality in the co-purchase graph."""
    return affinity.product_centrality(Baskets(load_tables(spark, data_dir).items))
