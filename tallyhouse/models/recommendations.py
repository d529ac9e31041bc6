"""Product recommendations based on families of co-purchased products.

An order's *anchor* is its most popular product, and each product is assigned to the family of the
anchor it is most often ordered with. A customer's score for a product is their purchase count in
its family times the product's share of that family's buyers. Overall popularity breaks ties and
provides fallback recommendations.

This avoids generating product pairs or cross joining customers with the catalogue. Within a family,
scores follow popularity, so only the first few products a customer has not bought need scoring. The
result is the exact top N by score, at a cost linear in the number of purchases.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.analytics import rollups
from tallyhouse.operators.sequences import with_row_numbers
from tallyhouse.operators.spreading import (
    SHARD,
    crowded_keys,
    join_evenly,
    look_up,
    spread_evenly,
    tasks_for,
)
from tallyhouse.runtime import materialize, union_all
from tallyhouse.schema import SalesTables

# Fallback family containing all candidates. Real family ids are popularity ranks, starting at 1.
ALL_PRODUCTS_FAMILY = 0
PAGE_SIZE = 4


def training_purchases(tables: SalesTables, held_out: int = 90) -> DataFrame:
    """Return the customer, order and product ids of every order line with valid foreign keys.

    The last `held_out` days are excluded.
    """
    orders = rollups.filter_known_customers(
        rollups.get_dated_orders(tables.orders), tables
    )
    order_lines = materialize(
        look_up(tables.items, tables.products, "product_id", "item_id", "left_semi")
        .join(orders, "order_id")
        .select("customer_id", "order_id", "product_id", "order_date")
    )
    cutoff = F.date_sub(order_lines.agg(F.max("order_date")).scalar(), held_out)
    return order_lines.filter(F.col("order_date") <= cutoff).drop("order_date")


def recommend(purchases: DataFrame, n: int = 5, exclude_top: int = 10) -> DataFrame:
    """Recommend `n` unpurchased products to each buyer, skipping the `exclude_top` most popular."""
    num_partitions = tasks_for(purchases)
    keys = ("customer_id", "product_id")
    purchase_counts = materialize(
        purchases.repartition(num_partitions, *keys).groupBy(*keys).count()
    )
    buyer_counts = purchase_counts.groupBy("product_id").agg(
        F.count("*").alias("buyers")
    )
    ranked_products = with_row_numbers(
        buyer_counts, "popularity", F.desc("buyers"), "product_id"
    )
    candidates = materialize(ranked_products.filter(F.col("popularity") > exclude_top))

    family_members = materialize(_with_families(candidates, purchases))
    fallback_members = candidates.withColumns(
        {"family": F.lit(ALL_PRODUCTS_FAMILY), "slot": F.col("popularity")}
    )
    all_members = union_all([family_members, fallback_members])
    family_stats = materialize(
        all_members.groupBy("family").agg(
            F.min("slot").alias("first"),
            F.max("slot").alias("last"),
            F.sum("buyers").alias("family_buyers"),
        )
    )
    affinities = (
        look_up(purchase_counts, family_members, "product_id", "customer_id", "left")
        .withColumn(
            "family",
            F.explode(F.array_compact(F.array("family", F.lit(ALL_PRODUCTS_FAMILY)))),
        )
        .repartition(num_partitions, "customer_id", "family")
        .groupBy("customer_id", "family")
        .agg(F.sum("count").alias("purchases"), F.count("slot").alias("owned"))
    )
    max_slot = F.least("last", F.col("first") + F.col("owned") + n - 1)
    page = F.explode(
        F.sequence(_page_index(F.col("first")), _page_index(max_slot))
    ).alias("page")
    required_pages = materialize(
        affinities.join(family_stats, "family").select(
            "customer_id", "family", "purchases", "family_buyers", page
        )
    )
    paged_members = all_members.withColumn("page", _page_index(F.col("slot")))
    score = F.col("purchases") * (F.col("buyers") / F.col("family_buyers"))
    scored_candidates = join_evenly(
        required_pages, paged_members, ["family", "page"], "customer_id"
    ).select(
        *keys,
        "popularity",
        F.when(F.col("family") != ALL_PRODUCTS_FAMILY, score).alias("score"),
    )
    return _top_n_unpurchased(
        scored_candidates, purchase_counts, n, tasks_for(required_pages, PAGE_SIZE)
    )


def _top_n_unpurchased(
    candidates: DataFrame, purchase_counts: DataFrame, n: int, num_partitions: int
) -> DataFrame:
    """Return each customer's top `n` scored candidates, excluding products they have bought.

    Candidates and purchases are co-partitioned in one shuffle, and only each shard's top `n` rows
    reach the final ranking.
    """
    purchased = purchase_counts.select(
        "customer_id", "product_id", F.lit(True).alias("owned")
    ).dropna()
    skewed_keys = crowded_keys(purchase_counts, ["customer_id"])

    def rank_within(*partition_cols: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(
            F.desc("score"), "popularity"
        )
        return F.row_number().over(window)

    return (
        spread_evenly(
            union_all([candidates, purchased]),
            skewed_keys,
            "product_id",
            num_partitions,
        )
        .groupBy("customer_id", SHARD, "product_id")
        .agg(
            F.max("score").alias("score"),
            F.min("popularity").alias("popularity"),
            F.max("owned").alias("owned"),
        )
        .filter(F.isnull("owned"))
        .withColumn("position", rank_within("customer_id", SHARD))
        .filter(F.col("position") <= n)
        .withColumn("position", rank_within("customer_id"))
        .filter(F.col("position") <= n)
        .select("customer_id", F.col("position").cast("bigint"), "product_id")
    )


def _with_families(candidates: DataFrame, purchases: DataFrame) -> DataFrame:
    """Add each candidate's `family` and `slot`, its row number by family and then popularity."""
    order_lines = materialize(
        look_up(purchases, candidates, "product_id", "order_id").select(
            "order_id", "popularity"
        )
    )
    order_anchors = materialize(
        order_lines.groupBy("order_id")
        .agg(F.min("popularity").alias("anchor"), F.max("popularity").alias("rarest"))
        .filter(F.col("anchor") < F.col("rarest"))
    )
    product_anchors = (
        join_evenly(order_lines, order_anchors, ["order_id"], "popularity")
        .groupBy("popularity", "anchor")
        .count()
        .groupBy("popularity")
        .agg(F.min_by("anchor", F.struct(-F.col("count"), "anchor")).alias("anchor"))
    )
    family_members = candidates.join(product_anchors, "popularity", "left").select(
        *candidates.columns, F.coalesce("anchor", "popularity").alias("family")
    )
    return with_row_numbers(family_members, "slot", "family", "popularity")


def _page_index(slot: Column) -> Column:
    return F.call_function("div", slot, F.lit(PAGE_SIZE))
