"""Frequent itemset mining by pattern growth, one itemset size per iteration.

The working table has one row per frequent `prefix` and distinct `tail`, the higher items that
follow the prefix in a basket. Infrequent extensions are pruned from each prefix's tails and
identical tails are merged, so the table shrinks quickly. Unlike the prefix trees of MLlib's
FP-growth it can spill to disk, and a long basket cannot overflow an executor's stack.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.runtime import IterationCheckpoint, materialize, union_all


def find_frequent_itemsets(df: DataFrame, min_baskets: int) -> DataFrame:
    """Return all itemsets of two or more items that occur in at least `min_baskets` baskets.

    `df` must have non-null `basket` and `item` columns. The result has `items` (a comma-separated
    string in ascending order), `size` and `baskets`. Infrequent items are pruned first, so basket
    length is bounded by the input row count divided by `min_baskets`.
    """
    frequent_items = materialize(
        df.groupBy("item").count().filter(F.col("count") >= min_baskets)
    )
    tails = (
        df.join(frequent_items, "item", "left_semi")
        .groupBy("basket")
        .agg(F.sort_array(F.collect_set("item")).alias("tail"))
        .withColumns({"prefix": F.lit(None).cast("string"), "baskets": F.lit(1)})
    )
    itemset_dfs = []
    tail_checkpoint = IterationCheckpoint()
    extension_checkpoint = IterationCheckpoint()
    while True:
        expanded = _expand_prefixes(
            tail_checkpoint.store(
                _count_support(tails.filter(F.size("tail") > 1), "tail")
            )
        )
        candidates = _count_support(
            expanded.withColumn("item", F.explode("tail")), "item"
        )
        frequent = materialize(candidates.filter(F.col("baskets") >= min_baskets))
        size = F.lit(len(itemset_dfs) + 2).cast("bigint").alias("size")
        itemset_dfs.append(
            frequent.select(_extended_prefix().alias("items"), size, "baskets")
        )

        # A larger itemset requires a prefix with at least two frequent extensions.
        extensions = frequent.groupBy("prefix").agg(
            F.collect_list("item").alias("kept")
        )
        extensions = extensions.filter(F.size("kept") > 1)
        if extensions.isEmpty():
            return union_all(itemset_dfs)
        tails = expanded.join(
            extension_checkpoint.store(extensions), "prefix"
        ).withColumn("tail", F.sort_array(F.array_intersect("kept", "tail")))


def _count_support(df: DataFrame, column: str) -> DataFrame:
    return df.groupBy("prefix", column).agg(F.sum("baskets").alias("baskets"))


def _expand_prefixes(tails: DataFrame) -> DataFrame:
    """Extend the prefix with each tail item, keeping the items after it as the new tail."""
    remaining = F.slice("tail", F.col("index") + 2, F.size("tail"))
    return (
        tails.select("*", F.posexplode("tail").alias("index", "item"))
        .filter(F.col("index") + 1 < F.size("tail"))
        .select(_extended_prefix().alias("prefix"), remaining.alias("tail"), "baskets")
    )


def _extended_prefix() -> Column:
    return F.concat_ws(",", "prefix", F.col("item").cast("string"))
