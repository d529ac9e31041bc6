"""The label model estimates accuracies without ground truth; the scorer matches held-out labels."""

from __future__ import annotations

import numpy as np
import pytest

from tallyhouse.llm import jobs, weak_labels
from tallyhouse.llm.weak_labels import ABSTAIN, LabellingFunction
from tests.llm.corpora import documents, edge_case_documents
from tests.scoring import roc_auc
from tests.support import query_duckdb, rows_of


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    num_samples = 50_000
    accuracies = np.array([0.95, 0.85, 0.6, 0.55, 0.5])
    coverage = np.array([0.6, 0.5, 1, 0.9, 1])
    y_true = rng.random((num_samples, 1)) < 0.7
    votes = np.where(rng.random((num_samples, 5)) < accuracies, y_true, ~y_true).astype(
        int
    )
    votes[rng.random((num_samples, 5)) > coverage] = ABSTAIN

    model = weak_labels.fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies() == pytest.approx(accuracies, abs=0.04)
    majority = (votes == 1).sum(axis=1) >= (votes == 0).sum(axis=1)
    scores = [
        np.mean(y_pred == y_true[:, 0])
        for y_pred in (model.posterior(votes) >= 0.5, majority)
    ]
    assert scores[0] > scores[1] + 0.05


def test_text_metrics_match_hand_computed_values():
    assert weak_labels.measures(
        b"go go GO! #1\n\ngo go GO! #1"
    ) == weak_labels.TextMetrics(
        words=8,
        word_length=18 / 8,
        letter_share=12 / 18,
        capital_share=4 / 18,
        symbols_per_word=2 / 8,
        plain_word_share=4 / 8,
        stops_per_word=2 / 8,
        top_word_share=4 / 8,
        echo_share=2 / 8,
        repeated_phrase_share=2 / 8,
        repeated_line_share=1 / 2,
    )


def test_scorer_generalises_to_texts_where_all_labelling_functions_abstain(spark):
    labelling_functions = [
        LabellingFunction(
            "capitals", bad="capital_share > 0.2", good="stops_per_word > 0"
        ),
        LabellingFunction(
            "symbols", bad="symbols_per_word > 0", good="stops_per_word > 0"
        ),
    ]
    # Synthetic examples of clean text and spam.
    texts = [f"tidal notes part {i}." for i in range(40)]
    texts += [f"cheap pills PRIZE ${i}" for i in range(40)]
    model = weak_labels.fit_quality(documents(spark, texts), labelling_functions)
    assert model.assess(b"cheap pills")[0] < 0.5 < model.assess(b"tidal notes")[0]


def test_scorer_handles_edge_case_documents_and_empty_training_set(spark):
    docs = edge_case_documents(spark)
    rows = rows_of(
        weak_labels.score_quality(docs, weak_labels.fit_quality(docs)).select(
            "score", "kept"
        )
    )
    assert [*rows[:3], rows[-1]] == [(0.0, False)] * 4
    assert all(0 <= score <= 1 and kept == (score >= 0.5) for score, kept in rows)
    assert weak_labels.fit_quality(docs.limit(0)).assess(b"some words") == (0.5, True)


def test_quality_scores_agree_with_held_out_labels(spark, sample_dir):
    labels = dict(query_duckdb(sample_dir, "SELECT doc_id, quality = 1 FROM labels"))
    rows = [
        row
        for row in jobs.quality_scores(spark, sample_dir).collect()
        if row.doc_id in labels
    ]
    y_true, scores, kept = map(
        np.array, zip(*((labels[doc_id], score, kept) for doc_id, score, kept in rows))
    )
    assert roc_auc(y_true, scores) > 0.97
    assert kept[y_true].mean() > 0.97 and kept[~y_true].mean() < 0.1
