"""Test the maximal segment scan against brute force and the toxicity model on unseen texts."""

from __future__ import annotations

import math
from itertools import combinations
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import jobs, toxicity
from tallyhouse.llm.toxicity import ExtremeValueDistribution, find_maximal_segments
from tests.llm.corpora import (
    documents,
    edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.scoring import roc_auc
from tests.support import create_df, query_duckdb, rows_of

LABELS_SCHEMA = "doc_id BIGINT, toxic INT"

# Nonsense words used as synthetic insults.
INSULTS = ["grumblewick", "snarfhead", "blort"]


def brute_force_segments(scores, start, end):
    """Find the highest-scoring segment, preferring the shortest on ties, then recurse on each side."""
    spans = combinations(range(start, end + 1), 2)
    best_score, _, best_start, best_end = max(
        ((sum(scores[a:b]), a - b, a, b) for a, b in spans), default=[0] * 4
    )
    if best_score <= 0:
        return []
    left, right = (
        brute_force_segments(scores, *bounds)
        for bounds in ((start, best_start), (best_end, end))
    )
    return [*left, (best_start, best_end, best_score), *right]


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(st.lists(st.integers(-6, 6) | st.just(0), max_size=20), st.integers(0, 2))
def test_maximal_segments_match_brute_force(scores, cost):
    sparse_scores = [
        (position, score) for position, score in enumerate(scores) if score
    ]
    expected = brute_force_segments([score - cost for score in scores], 0, len(scores))
    assert find_maximal_segments(sparse_scores, cost) == expected


def test_scan_runs_in_linear_time_when_no_segments_merge():
    assert len(find_maximal_segments(enumerate([1, -2] * 200_000))) == 200_000


def test_significance_threshold_increases_with_text_length():
    distribution = ExtremeValueDistribution(rate=0.01, decay=1.0, significance=0.01)
    assert distribution.surprise(5.0, 100) == pytest.approx(
        -math.log(1 - math.exp(-math.exp(-5)))
    )
    assert distribution.is_significant(5.0, 100) and not distribution.is_significant(
        5.0, 10_000
    )
    assert distribution.surprise(1e6, 100) == pytest.approx(1e6)


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(0)
    texts = [generate_text(rng, 60) for _ in range(300)]
    for doc_id in range(0, 300, 5):
        texts[
            doc_id
        ] += f" {rng.choice(INSULTS)} {generate_text(rng, 20)} {rng.choice(INSULTS)}"
    # Duplicates of one toxic text must not cause its benign words to be learned as toxic.
    texts += ["blort teapot"] * 100
    labels = [(doc_id, int(doc_id % 5 == 0 or doc_id >= 300)) for doc_id in range(400)]
    labels += [(0, 0), (None, 1), (1, None), (10**6, 1)]
    docs_df = documents(spark, texts)
    labels = create_df(spark, LABELS_SCHEMA, labels)
    return toxicity.fit_toxicity(
        with_conflicting_columns(docs_df), with_conflicting_columns(labels)
    )


def test_locates_all_toxic_passages_in_long_text(model):
    rng = Random(1)
    passages = ["BLORT, ka snarfhead", "grumblewicks"]
    text = f"İ😀 {generate_text(rng, 900)} {passages[0]}! {generate_text(rng, 900)} {passages[1]}"
    score, predicted, spans = model.assess(text.encode())
    assert [text[start:end] for start, end, _, _ in spans] == passages
    assert (
        predicted == 1 and score > 0.9 and all(p_value <= 0.01 for *_, p_value in spans)
    )


def test_clean_texts_are_not_flagged(model):
    rng = Random(2)
    texts = [
        "teapot",
        *(generate_text(rng, num_words) for num_words in (1, 10, 100, 1000, 10_000)),
    ]
    assert [model.assess(text.encode())[1] for text in texts] == [0] * 6


def test_scores_edge_case_rows_with_and_without_training_labels(spark, model):
    docs_df = edge_case_documents(spark)
    for fitted_model in (
        model,
        toxicity.fit_toxicity(docs_df, create_df(spark, LABELS_SCHEMA, [])),
    ):
        rows = rows_of(
            toxicity.score_toxicity(docs_df, fitted_model).select(
                "score", "predicted", "passages"
            )
        )
        assert len(rows) == docs_df.count()
        assert all(0 <= score < 0.5 and rest == [0, []] for score, *rest in rows)


def test_held_out_accuracy(spark, large_dir):
    labels = dict(query_duckdb(large_dir, "SELECT doc_id, toxic = 1 FROM labels"))
    held_out = jobs.toxicity_scores(spark, large_dir).filter("held_out").collect()
    labelled_rows = [
        (labels[row.doc_id], row.score, row.predicted)
        for row in held_out
        if row.doc_id in labels
    ]
    is_toxic, scores, predicted = map(np.array, zip(*labelled_rows))
    assert roc_auc(is_toxic, scores) > 0.95
    assert predicted[is_toxic].mean() > 0.88 and predicted[~is_toxic].mean() < 0.01
