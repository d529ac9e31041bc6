"""Test quality metrics against a Python reference and log ratios against exact n-gram counts."""

from __future__ import annotations

import math
import re
from collections import Counter
from random import Random

import numpy as np
import pytest

from tallyhouse.llm import jobs, quality_rules
from tallyhouse.llm.quality_rules import SMOOTHING, NgramRatios, apply_quality_rules
from tests.llm.corpora import documents, edge_case_documents
from tests.support import query_duckdb, rows_of

UNIFORM_RATIOS = NgramRatios([0])
COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def compute_expected_counts(text):
    def split_words(segment):
        return re.findall(r"[^\x20\x09-\x0D]+", segment)

    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def assert_counts(docs_df):
    rows = rows_of(
        apply_quality_rules(docs_df, UNIFORM_RATIOS).select("text", "kept", *COLUMNS)
    )
    assert len(rows) == docs_df.count()
    for text, kept, *counts in rows:
        assert (
            tuple(counts) == compute_expected_counts(text or "") and kept != counts[-1]
        )


def test_counts_for_random_texts_and_boundary_cases(spark):
    rng = Random(0)
    parts = ["a ", "a ", "b ", "b\n", "\n", "\r\n", "😀<\x0b", "\x85\xa0"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(80))) for _ in range(300)]
    fillers = [" ".join(map(str, range(count))) for count in (9, 10, 39, 40)]
    assert_counts(
        documents(
            spark,
            [
                *texts,
                *fillers,
                *(f"a b c d e {filler} a b c d e" for filler in fillers),
            ],
        )
    )


def test_counts_for_edge_case_rows_and_empty_input(spark):
    assert_counts(edge_case_documents(spark))
    assert_counts(documents(spark, ["one two three " * 40_000]))
    assert_counts(documents(spark, []))


def test_score_is_mean_log_ratio_of_unigrams_and_bigrams(spark):
    def count_ngrams(*texts):
        word_lists = [text.split() for text in texts]
        return Counter(
            ngram
            for words in word_lists
            for ngram in (*words, *zip(words, [*words[1:], ""]))
        )

    num_buckets = 4096
    trusted_texts = ["the cat sat", "the dog sat"] * 3000
    raw_texts = [*trusted_texts, *["buy $$$ now"] * 3000]
    ratios = quality_rules.fit_ngram_ratios(
        documents(spark, trusted_texts), documents(spark, raw_texts), num_buckets
    )
    trusted_counts = count_ngrams(*trusted_texts)
    raw_counts = count_ngrams(*raw_texts)
    prior = SMOOTHING * num_buckets

    def log_ratio(ngram):
        raw_prob = (raw_counts[ngram] + 1) / (raw_counts.total() + num_buckets)
        return math.log(
            (trusted_counts[ngram] + prior * raw_prob)
            / (trusted_counts.total() + prior)
            / raw_prob
        )

    texts = ["the cat sat", "buy $$$ now", "the dog now"]
    expected = [
        np.mean(list(map(log_ratio, count_ngrams(text).elements()))) for text in texts
    ]
    scored_df = apply_quality_rules(documents(spark, [*texts, None]), ratios)
    assert [row.log_ratio for row in scored_df.collect()] == pytest.approx(
        [*expected, 0], abs=1e-3
    )


def test_score_threshold_is_inclusive(spark):
    docs_df = documents(spark, [" ".join("abcdefghij")])
    kept_flags = [
        apply_quality_rules(docs_df, NgramRatios([n])).first().kept
        for n in (-150, -151)
    ]
    assert kept_flags == [True, False]


def test_log_ratios_are_zero_without_trusted_text(spark):
    ratios = quality_rules.fit_ngram_ratios(
        documents(spark, []), edge_case_documents(spark), buckets=8
    )
    assert ratios == NgramRatios([0] * 8)


def test_classifies_sample_data_accurately_without_python_udfs(spark, sample_dir):
    result = jobs.rule_verdicts(spark, sample_dir, trusted_texts=150)
    assert not re.search(
        "Python|Arrow|Pandas", result._jdf.queryExecution().executedPlan().toString()
    )
    kept_by_id = dict(rows_of(result.select("doc_id", "kept")))
    labels = query_duckdb(sample_dir, "SELECT doc_id, quality = 1 FROM labels")
    assert (
        np.mean(
            [
                kept_by_id[doc_id]
                for doc_id, is_high_quality in labels
                if is_high_quality
            ]
        )
        > 0.95
    )
    assert (
        np.mean(
            [
                kept_by_id[doc_id]
                for doc_id, is_high_quality in labels
                if not is_high_quality
            ]
        )
        < 0.1
    )
