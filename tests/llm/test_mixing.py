"""Test that every prefix of a mix follows the source weights, within budget and source capacity."""

from __future__ import annotations

from collections import Counter
from random import Random

import pytest

from tallyhouse.llm import jobs, mixing
from tests.llm.corpora import edge_case_documents
from tests.support import assert_same_rows, create_df, query_duckdb, rows_of

DOCUMENTS_SCHEMA = "doc_id BIGINT, source STRING, text STRING"


def weights(spark, **source_weights):
    return create_df(spark, "source STRING, weight DOUBLE", source_weights.items())


def test_mix_matches_hand_computed_example(spark):
    """Source `b` is allocated 20 of 40 words but capped at 6, so `a` and `c` split the other 34."""
    sources = [*"a" * 10, "b", *"c" * 8, "unlisted"]
    docs_df = create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(doc_id, source, "two words") for doc_id, source in enumerate(sources)],
    )
    mix = mixing.plan_mix(docs_df, weights(spark, a=1, b=2, c=1, absent=5))
    usage_df = mix.usage().groupBy("source", "source_size", "target").sum("taken")
    assert_same_rows(
        rows_of(usage_df),
        [
            ("a", 20, 17.0, 18),
            ("b", 2, 6.0, 6),
            ("c", 16, 17.0, 16),
            ("unlisted", 2, 0.0, 0),
        ],
    )
    assert (
        "".join(row.source for row in mix.documents(docs_df).collect())
        == "babcb" + "ac" * 7 + "a"
    )


def test_mix_is_proportional_in_every_prefix_and_deterministic(
    spark, monkeypatch, settings
):
    monkeypatch.setattr("tallyhouse.operators.sequences.SLICE_BITS", 5)
    rng = Random(0)
    source_weights = {"hot": 1, "warm": 2, "cold": 3}
    sources = rng.choices(list(source_weights), [6, 3, 2], k=900)
    docs_df = create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [
            (doc_id, name, "w " * rng.randint(1, 9))
            for doc_id, name in enumerate(sources)
        ],
    )

    def run_mix(df, seed=0):
        return rows_of(
            mixing.plan_mix(
                df, weights(spark, **source_weights), 3000, seed=seed
            ).documents(df)
        )

    first_run = run_mix(docs_df)
    word_counts = Counter()
    for _, source, text in first_run:
        word_counts[source] += len(text.split())
        assert all(
            abs(word_counts[name] - word_counts.total() * weight / 6) <= 9
            for name, weight in source_weights.items()
        )
    assert 3000 - 9 < word_counts.total() <= 3000
    occurrences = Counter(doc_id for doc_id, _, _ in first_run)
    for name in source_weights:
        counts = [
            occurrences[doc_id]
            for doc_id, source in enumerate(sources)
            if source == name
        ]
        assert max(counts) - min(counts) == 1
    settings(
        {"spark.sql.shuffle.partitions": "3", "spark.sql.adaptive.enabled": "false"}
    )
    assert run_mix(docs_df.repartition(5)) == first_run != run_mix(docs_df, seed=1)


def test_plan_includes_edge_case_rows_but_output_excludes_blank_texts(spark):
    docs_df = edge_case_documents(spark)
    mix = mixing.plan_mix(
        docs_df, jobs.assign_round_robin_weights(docs_df), budget=10**9, epochs=2
    )
    sizes = [*enumerate([0, 0, 0, 2, 3, 1, 120_000]), (3, 2), (None, 0)]
    usage_df = mix.usage().select("doc_id", "size", "taken")
    assert_same_rows(
        rows_of(usage_df), [(doc_id, size, 2 * size) for doc_id, size in sizes]
    )
    mixed_df = mix.documents(docs_df)
    assert mixed_df.dtypes == docs_df.dtypes
    assert Counter(row[0] for row in rows_of(mixed_df)) == {3: 4, 4: 2, 5: 2, 6: 2}


def test_round_robin_weights_follow_code_point_order_with_nulls_last(spark):
    docs_df = create_df(spark, "source STRING", zip(["😀", None, "a", "Z", "ｚ", "a"]))
    expected = [("Z", 1), ("a", 2), ("ｚ", 3), ("😀", 1), (None, 2)]
    assert_same_rows(rows_of(jobs.assign_round_robin_weights(docs_df)), expected)


def test_sample_data_sources_are_within_one_document_of_target(spark, sample_dir):
    usage_pdf = jobs.source_mix(spark, sample_dir).toArrow().to_pandas()
    assert [(len(usage_pdf),)] == query_duckdb(
        sample_dir, "SELECT count(*) FROM documents"
    )
    assert (usage_pdf.taken <= 3 * usage_pdf["size"]).all()
    source_stats = usage_pdf.groupby("source").agg(
        {"target": "max", "taken": "sum", "size": "max"}
    )
    assert source_stats.target.sum() == pytest.approx(usage_pdf["size"].sum())
    assert (
        (source_stats.taken - source_stats.target).abs() <= source_stats["size"]
    ).all()
