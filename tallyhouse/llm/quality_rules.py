"""Quality filters in native Spark SQL: count-based heuristics and a hashed n-gram likelihood ratio.

The ratio follows Xie et al., "Data Selection for Language Models via Importance Resampling" (2023).
A multinomial over hashed unigrams and bigrams is fitted to each of the trusted and raw corpora.
Instead of being resampled, documents are selected by a fixed threshold on their mean log-ratio.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.frames import (
    WORD_PATTERN,
    evaluate_once,
    text_or_empty,
    with_struct_fields,
    split_words,
)
from tallyhouse.runtime import map_concurrently

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
SYMBOL_PATTERN = "[#*$%&|<>]"

# Matches a run of letters and digits, or a run of other non-whitespace characters.
TOKEN_PATTERN = r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]+"
# Pseudocounts per bucket used to smooth the trusted counts toward the raw distribution.
SMOOTHING = 4
# Log-ratios are stored as fixed-point integers, so their sums are exact in any order.
UNITS_PER_NAT = 1000


@dataclass(frozen=True)
class NgramRatios:
    """Log-likelihood ratios of trusted to raw text, one per hash bucket."""

    log_ratios: Sequence[int]

    def score(self, text: Column) -> Column:
        """Return the mean log-ratio of a text's n-grams in nats, or 0 if it has none."""
        # Use one literal that the optimizer constant-folds to an array, not one per bucket.
        lookup = F.split(F.lit(",".join(map(str, self.log_ratios))), ",").cast(
            "array<bigint>"
        )

        def mean_log_ratio(hashes: Column) -> Column:
            total = _array_sum(
                hashes, lambda h: lookup[h.bitwiseAND(len(self.log_ratios) - 1)]
            )
            return total / F.greatest(F.size(hashes), F.lit(1)) / UNITS_PER_NAT

        return evaluate_once(ngram_hashes(text), mean_log_ratio)


def fit_ngram_ratios(
    trusted_docs: DataFrame, raw_docs: DataFrame, buckets: int = 2**14
) -> NgramRatios:
    """Fit n-gram log-ratios on the `text` of both DataFrames. Without trusted text, all are 0."""
    if buckets.bit_count() != 1:
        raise ValueError("The number of buckets must be a power of two.")

    def count_by_bucket(docs: DataFrame) -> list[int]:
        hashes = docs.select(
            F.explode(ngram_hashes(text_or_empty("text"))).alias("hash")
        )
        counts = dict(
            hashes.groupBy(F.col("hash").bitwiseAND(buckets - 1)).count().collect()
        )
        return [counts.get(bucket, 0) for bucket in range(buckets)]

    trusted_counts, raw_counts = map_concurrently(
        raw_docs.sparkSession, count_by_bucket, (trusted_docs, raw_docs)
    )
    prior = SMOOTHING * buckets
    trusted_total = sum(trusted_counts)
    raw_total = sum(raw_counts)

    def log_ratio(trusted_count: int, raw_count: int) -> int:
        raw_prob = (raw_count + 1) / (raw_total + buckets)
        trusted_prob = (trusted_count + prior * raw_prob) / (trusted_total + prior)
        return round(UNITS_PER_NAT * math.log(trusted_prob / raw_prob))

    return NgramRatios(list(map(log_ratio, trusted_counts, raw_counts)))


def apply_quality_rules(
    docs: DataFrame, ratios: NgramRatios, threshold: float = -0.15, text: str = "text"
) -> DataFrame:
    """Add or replace the `text_statistics` columns, plus `log_ratio`, `base_failed` and `kept`.

    A text fails the base rules if it has fewer than `MIN_WORDS` words, or more than
    `MAX_REPEAT_PERCENT` percent of them are in repeated windows. Otherwise it is kept if its
    `log_ratio` is at least `threshold`. Null text is treated as empty and fails. Each row is scored
    independently on its full text, so there is no shuffle and no rows are dropped.
    """
    content = text_or_empty(text)
    stats_df = with_struct_fields(docs, text_statistics(content))
    scored_df = with_struct_fields(
        stats_df, F.struct(ratios.score(content).alias("log_ratio"))
    )
    num_words = F.col("n_words")
    base_failed = (num_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * num_words
    )
    is_kept = ~base_failed & (F.col("log_ratio") >= threshold)
    return scored_df.withColumns({"base_failed": base_failed, "kept": is_kept})


def text_statistics(text: Column) -> Column:
    """Return a struct of five counts. Words are delimited by ASCII whitespace.

    - `n_words`: words.
    - `word_chars`: characters in words.
    - `n_symbols`: matches of `SYMBOL_PATTERN`.
    - `n_dup_lines`: non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: words covered by five-word windows that occur more than once.
    """
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def compute_statistics(words: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": evaluate_once(lines, _count_duplicates),
            "n_repeat_words": _count_words_in_repeats(words),
        }
        return F.struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    return evaluate_once(split_words(text), compute_statistics)


def ngram_hashes(text: Column) -> Column:
    """Return unigram and bigram hashes. The final bigram pairs the last token with null."""
    tokens = F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0)
    unigrams = F.transform(tokens, lambda token: F.hash(token))
    return evaluate_once(
        unigrams, lambda hashes: F.concat(hashes, _zip_with_lead(hashes, 1, F.hash))
    )


def _count_words_in_repeats(words: Column) -> Column:
    """Count the words covered by repeated windows.

    Windows are compared by hash first; only those with a duplicate hash are compared by text.
    """

    def build_window(start: Column) -> Column:
        window = F.concat_ws(
            " ", *(words[start + offset] for offset in range(REPEAT_WINDOW))
        )
        return F.struct(window.alias("words"), start.alias("start"))

    def count_covered_words(starts: Column) -> Column:
        gaps = _zip_with_lead(starts, 1, lambda start, next_start: next_start - start)
        return _array_sum(gaps, lambda gap: F.least(gap, F.lit(REPEAT_WINDOW)))

    def count_from_hashes(hashes: Column) -> Column:
        packed = F.transform(hashes, lambda h, start: h.cast("bigint") * 2**32 + start)
        candidates = _filter_repeated_keys(
            packed, lambda entry: F.shiftright(entry, 32)
        )
        windows = F.transform(
            candidates, lambda entry: build_window(entry.bitwiseAND(2**32 - 1))
        )
        repeated = _filter_repeated_keys(windows, lambda window: window["words"])
        starts = F.sort_array(repeated["start"])
        return F.when(
            _count_duplicates(hashes) > 0, evaluate_once(starts, count_covered_words)
        ).otherwise(0)

    return evaluate_once(_window_hashes(words), count_from_hashes)


def _window_hashes(words: Column) -> Column:
    """Hash each sliding window of `REPEAT_WINDOW` words.

    Each iteration combines two shorter windows into one up to twice as long.
    """
    windows, length = words, 1
    while length < REPEAT_WINDOW:
        step = min(length, REPEAT_WINDOW - length)
        windows = evaluate_once(
            windows, lambda prev: _zip_with_lead(prev, step, F.hash)
        )
        length = length + step
    return F.slice(windows, 1, F.greatest(F.size(words) - REPEAT_WINDOW + 1, F.lit(0)))


def _filter_repeated_keys(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items with a duplicate key. Sorting the items must also order them by key."""

    def filter_duplicates(sorted_items: Column) -> Column:
        def has_duplicate_key(item: Column, index: Column) -> Column:
            prev_key, next_key = (
                key(F.get(sorted_items, index + offset)) for offset in (-1, 1)
            )
            return key(item).eqNullSafe(prev_key) | key(item).eqNullSafe(next_key)

        return F.filter(sorted_items, has_duplicate_key)

    return evaluate_once(F.sort_array(items), filter_duplicates)


def _zip_with_lead(
    items: Column, offset: int, combine: Callable[[Column, Column], Column]
) -> Column:
    """Combine each item with the one `offset` positions ahead, or with null past the end."""
    shifted = F.slice(items, offset + 1, F.size(items))
    return F.zip_with(items, shifted, lambda item, lead: combine(item, lead))


def _count_duplicates(items: Column) -> Column:
    return F.size(items) - F.size(F.array_distinct(items))


def _array_sum(items: Column, func: Callable[[Column], Column]) -> Column:
    return F.aggregate(items, F.lit(0).cast("bigint"), lambda acc, x: acc + func(x))
