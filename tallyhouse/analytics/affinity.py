"""Market basket analysis: cross-sell pairs, frequent itemsets and product centrality."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.baskets import Baskets
from tallyhouse.operators.groups import with_group_aggregates
from tallyhouse.operators.itemsets import find_frequent_itemsets
from tallyhouse.operators.linear import solve_symmetric
from tallyhouse.runtime import materialize


def product_pairs(baskets: Baskets, min_orders: int = 3) -> DataFrame:
    """Return product pairs that co-occur in at least `min_orders` baskets, with confidence and lift."""
    counts = baskets.product_counts
    pair_count = F.col("orders_together")
    count_a = F.col("with_a")
    count_b = F.col("with_b")
    return (
        baskets.frequent_pairs(min_orders)
        .join(counts.toDF("product_a", "with_a"), "product_a")
        .join(counts.toDF("product_b", "with_b"), "product_b")
        .select(
            "product_a",
            "product_b",
            pair_count,
            (pair_count / count_a).alias("confidence_a_to_b"),
            (pair_count / count_b).alias("confidence_b_to_a"),
            (pair_count / count_a * baskets.count() / count_b).alias("lift"),
        )
    )


def frequent_product_sets(
    items: DataFrame, min_orders: int = 5, min_support: float = 0.001
) -> DataFrame:
    """Return itemsets of two or more products that meet both `min_orders` and `min_support`.

    At most (mean line items per order / `min_support`) products can be frequent at any data volume,
    so the cost is bounded even for an order that contains the whole catalogue.
    """
    basket_items = (
        items.select("order_id", "product_id").dropna().toDF("basket", "item")
    )
    basket_count = basket_items.select("basket").distinct().count()
    min_count = max(min_orders, math.ceil(basket_count * Fraction(str(min_support))))
    return find_frequent_itemsets(basket_items, min_count).toDF(
        "product_ids", "set_size", "total_orders"
    )


def product_centrality(
    baskets: Baskets, damping: float = 0.85, relative_error: float = 9e-4
) -> DataFrame:
    """Compute weighted PageRank on the co-purchase graph, within `relative_error` per product.

    An edge's weight is the number of orders containing both products. The graph is undirected, so
    score / weight solves a symmetric system, which takes far fewer passes than power iteration.
    The maximum relative residual bounds the relative error of every score.
    """
    pairs = materialize(baskets.ordinary_pairs())
    products = materialize(baskets.companions(pairs))
    bidirectional_pairs = F.stack(
        F.lit(2), "product_a", "product_b", "product_b", "product_a"
    )
    edges = pairs.select(bidirectional_pairs.alias("source", "id"), "orders")

    def multiply_off_diagonal(vector: DataFrame) -> DataFrame:
        inflow = edges.join(vector.withColumnRenamed("id", "source"), "source").select(
            "id", (F.col("value") * F.col("orders")).alias("value")
        )
        if baskets.has_bulk:
            inflow = inflow.unionByName(_compute_bulk_inflow(baskets.bulk, vector))
        return inflow.withColumn("value", -damping * F.col("value"))

    teleport_prob = (1 - damping) / max(products.count(), 1)
    equations = products.select(
        F.col("product_id").alias("id"),
        F.col("weight").alias("diagonal"),
        F.lit(teleport_prob).alias("target"),
    )
    solution = solve_symmetric(
        equations, multiply_off_diagonal, tolerance=relative_error * teleport_prob
    )
    return products.join(solution, F.col("product_id") == F.col("id")).select(
        "product_id", "neighbours", (F.col("solution") * F.col("weight")).alias("score")
    )


def _compute_bulk_inflow(bulk_items: DataFrame, vector: DataFrame) -> DataFrame:
    """Compute each product's inflow per bulk order: the order's sum of values minus its own."""
    item_values = bulk_items.withColumnRenamed("product_id", "id").join(vector, "id")
    with_totals = with_group_aggregates(
        item_values, ["basket"], "id", {"pool": (F.sum, "value")}
    )
    return with_totals.select("id", (F.col("pool") - F.col("value")).alias("value"))
