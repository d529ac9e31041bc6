"""Mix sources to target weights using weighted fair queueing.

Each source is a queue that repeats its shuffled documents for a few epochs. A document's virtual
finish time is its source's cumulative size divided by the source's weight. Sorting all queues by
that time interleaves them so that every prefix has the target proportions, and the mix is the
prefix that fits the budget. When a queue is exhausted, its share is redistributed by weight.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.frames import WORD_PATTERN, quoted, text_or_empty
from tallyhouse.operators.sequences import slice_by_sort_order, with_running_values
from tallyhouse.runtime import materialize


@dataclass(frozen=True)
class MixPlan:
    """A plan for mixing sources. Its DataFrames contain no document text.

    `entries` has a row per document: `entry`, `doc_id`, `content`, `source` and `size`.
    `sources` has a row per source: `source`, `weight`, `source_size` and `target`.
    `schedule` has a row per use of a document: `entry`, `epoch` and a 1-based `position`.
    """

    entries: DataFrame
    sources: DataFrame
    schedule: DataFrame

    def usage(self) -> DataFrame:
        """Return each document's usage in the mix.

        The columns are `doc_id`, `size`, `source_size`, `target`, `taken` (in words) and `source`.
        """
        usage_counts = self.schedule.groupBy("entry").count()
        words_used = F.col("size") * F.coalesce("count", F.lit(0))
        return _join_sources(
            self.entries.join(usage_counts, "entry", "left"), self.sources
        ).select(
            "doc_id",
            "size",
            "source_size",
            "target",
            words_used.alias("taken"),
            "source",
        )

    def documents(self, docs: DataFrame) -> DataFrame:
        """Return the rows of the planned `docs` in mix order, once per scheduled use.

        Rows with the same id, source and text are treated as interchangeable.
        """
        positions = self.schedule.join(self.entries, "entry").select(
            F.struct("doc_id", "content").alias("key"), "position"
        )
        join_key = F.struct("doc_id", _content_hash().alias("content")).alias("key")
        deduped_docs = docs.groupBy(join_key).agg(
            F.first(F.struct(*map(quoted, docs.columns))).alias("row")
        )
        return (
            deduped_docs.join(materialize(positions), "key")
            .orderBy("position")
            .select("row.*")
        )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: int | None = None,
    epochs: int = 3,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of `docs` (`doc_id`, `source`, `text`) using `weights` (`source`, `weight`).

    Sizes count words separated by ASCII whitespace, and `budget` defaults to the total corpus size.
    Documents are never split and are used at most `epochs` times. The mix stops before the first
    document that would exceed the budget, so a source misses its target by about one document.
    The result is deterministic.

    A null source is treated like any other. Sources without a positive weight are excluded, as are
    null or empty texts. Duplicate rows count as separate documents. Ties in finish time are broken
    by source name. Other columns are ignored, and empty input produces an empty mix.
    """
    if epochs < 1:
        raise ValueError("A mix needs at least one epoch.")
    entries = materialize(
        docs.select(
            F.monotonically_increasing_id().alias("entry"),
            "doc_id",
            _content_hash().alias("content"),
            "source",
            F.regexp_count(text_or_empty("text"), F.lit(WORD_PATTERN))
            .cast("bigint")
            .alias("size"),
        )
    )
    source_sizes = entries.groupBy("source").agg(F.sum("size").alias("source_size"))
    source_weights = weights.groupBy("source").agg(F.sum("weight").alias("weight"))
    clamped_weight = F.greatest(
        F.nanvl(F.col("weight").cast("double"), F.lit(0.0)), F.lit(0.0)
    )
    sources = materialize(
        _join_sources(source_sizes, source_weights).withColumn("weight", clamped_weight)
    )
    if budget is None:
        budget = sources.agg(F.sum("source_size")).first()[0] or 0

    size_per_weight = _solve_size_per_weight(sources, budget, epochs)
    target_size = F.least(
        size_per_weight * F.col("weight"), epochs * F.col("source_size").cast("double")
    )
    schedule = _build_schedule(_join_sources(entries, sources), budget, epochs, seed)
    return MixPlan(entries, sources.withColumn("target", target_size), schedule)


def _build_schedule(
    entries: DataFrame, budget: int, epochs: int, seed: int
) -> DataFrame:
    """Schedule documents by virtual finish time until the budget is reached.

    Both running sums are computed over range partitions, so no source is forced into one task.
    """
    queued = entries.filter((F.col("size") > 0) & (F.col("weight") > 0)).withColumns(
        {
            "queue": F.struct("source"),
            "lot": F.xxhash64(F.lit(seed), "doc_id", "content"),
        }
    )
    queue_order = ("lot", "doc_id", "entry")
    queued = with_running_values(
        slice_by_sort_order(queued, "queue", *queue_order),
        ["queue"],
        queue_order,
        sums={"served": F.col("size")},
    )

    finish_time = (F.col("epoch") * F.col("source_size") + F.col("served")) / F.col(
        "weight"
    )
    candidates = queued.withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), F.lit(epochs - 1)))
    )
    mix_order = ("finish", "source", "epoch", "served")
    candidates = candidates.withColumn("finish", finish_time).select(
        *mix_order, "entry", "size"
    )
    sums = {"spent": F.col("size"), "position": F.lit(1)}
    return (
        with_running_values(
            slice_by_sort_order(candidates, *mix_order), [], mix_order, sums=sums
        )
        .filter(F.col("spent") <= budget)
        .select("entry", "epoch", "position")
    )


def _solve_size_per_weight(sources: DataFrame, budget: int, epochs: int) -> float:
    """Find the size per unit weight that exhausts the budget or all sources, by water-filling."""
    capacity = epochs * F.col("source_size")
    size_per_weight = 0.0
    while True:
        is_exhausted = capacity <= size_per_weight * F.col("weight")
        exhausted_size, active_weight = (
            sources.filter(F.col("weight") > 0)
            .agg(
                F.sum(F.when(is_exhausted, capacity)),
                F.sum(F.when(~is_exhausted, F.col("weight"))),
            )
            .first()
        )
        next_estimate = (
            (budget - (exhausted_size or 0)) / active_weight
            if active_weight
            else size_per_weight
        )
        if next_estimate <= size_per_weight:
            return size_per_weight
        size_per_weight = next_estimate


def _content_hash() -> Column:
    """Hash `source` and `text` to distinguish documents that share an id."""
    return F.xxhash64(F.isnull("source"), "source", F.isnull("text"), "text")


def _join_sources(df: DataFrame, sources: DataFrame) -> DataFrame:
    """Left join `df` to `sources` on `source`, using null-safe equality."""
    renamed_sources = sources.withColumnRenamed("source", "source_name")
    join_condition = F.col("source").eqNullSafe(F.col("source_name"))
    return df.join(renamed_sources, join_condition, "left").drop("source_name")
