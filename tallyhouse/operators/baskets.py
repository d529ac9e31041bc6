"""Market baskets and product co-occurrence counts.

Product pairs are enumerated directly in ordinary baskets, whose size is bounded. For bulk orders,
products that appear in exactly the same orders form an equivalence *class*, so only each order's
classes need to be paired. This helps most when bulk orders are few or similar. When many overlap at
random, classes are often singletons, and the cost is that of enumerating each pair once, in tiles
of bounded size.

Bulk orders are bucketed into *tiers* by size, and a tier's classes ignore orders in lower tiers.
Higher tiers have fewer orders and therefore coarser classes. An order far larger than all others is
the only one in its tier, and has a single class even if it contains the whole catalogue.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.fingerprints import multiset_fingerprint
from tallyhouse.operators.groups import with_group_aggregates
from tallyhouse.runtime import materialize, union_all

# An order with more line items than the first limit is a bulk order. Each limit starts a new tier.
TIER_LIMITS = tuple(512 * 16**exponent for exponent in range(6))
# Approximate number of rows from each side of the join in one tile.
TILE_ROWS = 256


@dataclass(frozen=True)
class _Tier:
    """One tier's equivalence classes, each identified by its minimum product id.

    `classes` maps each product to its `class` and the class `size`. `class_pairs` holds the
    co-occurrence counts `orders` (this tier) and `larger_orders` (higher tiers) for the classes
    `product_a` <= `product_b`, along with `size_a` and `size_b`.
    """

    classes: DataFrame
    class_pairs: DataFrame


class Baskets:
    """The distinct products for each order id. Ids do not need to exist in other tables.

    `ordinary` has a sorted array of `products` for each ordinary order. `bulk` has one row per
    `basket` and `product_id` for the remaining orders, with the order's `tier`.
    """

    def __init__(self, items: DataFrame, tier_limits: Sequence[int] = TIER_LIMITS):
        line_items = items.select("order_id", "product_id").dropna()
        tier = sum((F.count("*") > limit).cast("int") for limit in tier_limits)
        order_tiers = line_items.groupBy("order_id").agg(tier.alias("tier"))
        bulk_orders = materialize(order_tiers.filter(F.col("tier") > 0))
        self._tier_sizes = dict(bulk_orders.groupBy("tier").count().collect())
        if not self.has_bulk:
            # limit(0) tells the optimizer the table is empty, so it eliminates the join.
            bulk_orders = bulk_orders.limit(0)

        # Group by a derived id: Spark won't split a skewed join followed by a groupBy on its key.
        basket_items = line_items.join(bulk_orders, "order_id", "left").withColumns(
            {
                "basket": F.bitwise_not("order_id"),
                "bulk_product": F.when(F.isnotnull("tier"), F.col("product_id")),
            }
        )
        products = F.sort_array(F.collect_set("product_id")).alias("products")
        baskets = materialize(
            basket_items.groupBy("basket", "tier", "bulk_product").agg(products)
        )
        self.ordinary = baskets.filter(F.isnull("tier")).select("products")
        self.bulk = baskets.filter(F.isnotnull("tier")).select(
            F.col("bulk_product").alias("product_id"), "basket", "tier"
        )

    @property
    def has_bulk(self) -> bool:
        return bool(self._tier_sizes)

    def count(self) -> int:
        return self.ordinary.count() + sum(self._tier_sizes.values())

    @cached_property
    def product_counts(self) -> DataFrame:
        """The number of `baskets` that contain each product."""
        ordinary_items = self.ordinary.select(F.explode("products").alias("product_id"))
        all_items = ordinary_items.union(self.bulk.select("product_id"))
        return materialize(
            all_items.groupBy("product_id").agg(F.count("*").alias("baskets"))
        )

    def ordinary_pairs(self) -> DataFrame:
        """Return the pairs `product_a` < `product_b` that co-occur in an ordinary basket.

        `orders` counts the ordinary baskets containing both, and `larger_orders` the bulk ones.
        """
        return _with_larger_order_counts(self._listed_pairs(), self._all_tiers)

    def frequent_pairs(self, min_orders: int) -> DataFrame:
        """Return the pairs `product_a` < `product_b` with `orders_together` >= `min_orders`.

        A product below that support threshold cannot be in a frequent pair, so it is pruned from
        bulk orders first.
        """

        def filter_frequent(pairs: DataFrame) -> DataFrame:
            support = F.col("orders") + F.col("larger_orders")
            return pairs.filter(support >= min_orders).withColumn(
                "orders_together", support
            )

        frequent_products = self.product_counts.filter(F.col("baskets") >= min_orders)
        tiers = self._tiers(
            self.bulk.join(frequent_products, "product_id", "left_semi")
        )
        pair_dfs = [
            filter_frequent(_with_larger_order_counts(self._listed_pairs(), tiers))
        ]
        pair_dfs += [
            _expand_to_product_pairs(filter_frequent(tier.class_pairs), tier.classes)
            for tier in tiers
        ]
        # A pair appears once per tier it occurs in, and its lowest tier has the full count.
        return (
            union_all(pair_dfs)
            .groupBy("product_a", "product_b")
            .agg(F.max("orders_together").alias("orders_together"))
        )

    def companions(self, ordinary_pairs: DataFrame) -> DataFrame:
        """Return each co-purchased product's degree (`neighbours`) and weighted degree (`weight`).

        The weight counts a neighbour once per shared basket. The degree counts it only once, in the
        highest tier where the two products co-occur.
        """
        is_highest_tier = (F.col("larger_orders") == 0).cast("bigint")
        degree_dfs = [
            ordinary_pairs.select(
                F.explode(F.array("product_a", "product_b")).alias("product_id"),
                is_highest_tier.alias("neighbours"),
                F.col("orders").alias("weight"),
            )
        ]
        degree_aggs = (
            F.sum(F.col("others") * is_highest_tier).alias("neighbours"),
            F.sum(F.col("others") * F.col("orders")).alias("weight"),
        )
        # A product co-occurs with every member of the paired class, excluding itself.
        same_class = F.col("product_a") == F.col("product_b")
        degree_a = F.col("size_b") - same_class.cast("int")
        degree_b = F.when(~same_class, F.col("size_a"))
        endpoints = F.stack(F.lit(2), "product_a", degree_a, "product_b", degree_b)
        for tier in self._all_tiers:
            class_edges = tier.class_pairs.select(
                "*", endpoints.alias("class", "others")
            )
            class_degrees = materialize(class_edges.groupBy("class").agg(*degree_aggs))
            degree_dfs.append(tier.classes.join(class_degrees, "class"))
        return (
            union_all(degree_dfs)
            .groupBy("product_id")
            .agg(
                F.sum("neighbours").alias("neighbours"), F.sum("weight").alias("weight")
            )
            .filter(F.col("neighbours") > 0)
        )

    def _listed_pairs(self) -> DataFrame:
        remaining_products = F.slice("products", F.col("index") + 2, F.size("products"))
        return (
            self.ordinary.select(
                "products", F.posexplode("products").alias("index", "product_a")
            )
            .select("product_a", F.explode(remaining_products).alias("product_b"))
            .groupBy("product_a", "product_b")
            .agg(F.count("*").alias("orders"))
        )

    @cached_property
    def _all_tiers(self) -> list[_Tier]:
        return self._tiers(self.bulk)

    def _tiers(self, bulk: DataFrame) -> list[_Tier]:
        tiers: list[_Tier] = []
        aggs = {"class": (F.min, "product_id"), "size": (F.sum, F.lit(1))}
        for tier_number in sorted(self._tier_sizes, reverse=True):
            fingerprints = materialize(
                bulk.filter(F.col("tier") >= tier_number)
                .groupBy("product_id")
                .agg(multiset_fingerprint("basket").alias("print"))
            )
            classes = with_group_aggregates(
                fingerprints, ["print"], "product_id", aggs
            ).drop("print")
            classes = materialize(classes)
            class_pairs = _count_class_pairs(
                bulk.filter(F.col("tier") == tier_number), classes
            )
            tiers.append(
                _Tier(
                    classes, materialize(_with_larger_order_counts(class_pairs, tiers))
                )
            )
        return tiers


def _count_class_pairs(items: DataFrame, classes: DataFrame) -> DataFrame:
    """Count baskets per class pair, using a self-join with one tile per pair of hash buckets."""
    basket_classes = items.join(classes, "product_id").filter(
        F.col("product_id") == F.col("class")
    )
    with_counts = with_group_aggregates(
        basket_classes, ["basket"], "class", {"classes": (F.sum, F.lit(1))}
    )
    num_buckets = _num_buckets("classes")
    bucketed = materialize(
        with_counts.select(
            "basket", "class", "size", _hash_bucket("class", num_buckets), num_buckets
        )
    )

    left, right = (
        bucketed.toDF(
            "basket", f"product_{side}", f"size_{side}", f"part_{side}", "parts"
        )
        for side in "ab"
    )
    all_buckets = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    pairs = _tiled_join(
        left.withColumn("part_b", all_buckets),
        right.withColumn("part_a", all_buckets),
        ["basket", "part_a", "part_b"],
    )
    return (
        pairs.filter(F.col("product_a") <= F.col("product_b"))
        .groupBy("product_a", "product_b", "size_a", "size_b")
        .agg(F.count("*").alias("orders"))
    )


def _expand_to_product_pairs(class_pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """Expand class pairs into pairs `product_a` < `product_b`, keeping `orders_together`."""
    left = class_pairs.join(classes.drop("size").toDF("one", "product_a"), "product_a")
    right = classes.select(
        "product_id", "class", _hash_bucket("product_id", _num_buckets("size"))
    )
    pairs = _tiled_join(
        left.withColumn(
            "part", F.explode(F.sequence(F.lit(0), _num_buckets("size_b") - 1))
        ),
        right.toDF("other", "product_b", "part"),
        ["product_b", "part"],
    )
    return pairs.filter(F.col("one") != F.col("other")).select(
        F.least("one", "other").alias("product_a"),
        F.greatest("one", "other").alias("product_b"),
        "orders_together",
    )


def _with_larger_order_counts(pairs: DataFrame, tiers: Sequence[_Tier]) -> DataFrame:
    """Add `larger_orders`, the count of orders in `tiers` with both `product_a` and `product_b`."""
    result = pairs.withColumn("larger_orders", F.lit(0))
    needs_swap = F.col("_a") > F.col("_b")
    sorted_keys = {
        "_a": F.when(needs_swap, F.col("_b")).otherwise(F.col("_a")),
        "_b": F.when(needs_swap, F.col("_a")).otherwise(F.col("_b")),
    }
    for tier in tiers:
        classes = tier.classes.drop("size")
        counts = tier.class_pairs.select("product_a", "product_b", "orders").toDF(
            "_a", "_b", "_n"
        )
        result = (
            result.join(classes.toDF("product_a", "_a"), "product_a", "left")
            .join(classes.toDF("product_b", "_b"), "product_b", "left")
            .withColumns(sorted_keys)
            .join(counts, ["_a", "_b"], "left")
            .withColumn(
                "larger_orders", F.col("larger_orders") + F.coalesce("_n", F.lit(0))
            )
            .drop(*counts.columns)
        )
    return result


def _num_buckets(count_col: str) -> Column:
    return F.ceil(F.col(count_col) / TILE_ROWS)


def _hash_bucket(product_col: str, num_buckets: Column) -> Column:
    return F.pmod(F.xxhash64(product_col), num_buckets)


def _tiled_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Join on tile keys, fixing the partition count so Spark won't coalesce the small inputs."""
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return left.repartition(num_partitions, *keys).join(
        right.repartition(num_partitions, *keys), keys
    )
