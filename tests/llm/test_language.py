"""Test language identification on texts not used to train the dictionaries."""

from __future__ import annotations

from random import Random

import pytest

from tallyhouse.llm import jobs, language
from tests.llm.corpora import edge_case_documents, generate_text
from tests.support import create_df, query_duckdb, rows_of

# Syllables for two synthetic languages.
SYLLABLES = {"ka": "ka ri to mu se na", "zu": "жу бо ле ны ща фи"}


@pytest.fixture(scope="module")
def labelled(spark):
    rng = Random(0)
    rows = [
        (lang, generate_text(rng, 80, syllables))
        for lang, syllables in [*SYLLABLES.items()] * 30
    ]
    return create_df(
        spark, "lang STRING, text STRING", [*rows, (None, "unlabelled"), ("no", None)]
    )


@pytest.fixture(scope="module")
def model(labelled):
    return language.fit_languages(
        labelled, texts_per_language=10, dictionary_bytes=2000
    )


def test_dictionaries_are_bounded_and_invariant_to_duplicates_and_partitioning(
    labelled, model
):
    assert set(model.dictionaries) == set(SYLLABLES)
    assert all(1000 < len(content) <= 2001 for content in model.dictionaries.values())
    assert (
        language.fit_languages(labelled.union(labelled).repartition(5), 10, 2000)
        == model
    )


def test_classification_uses_full_text(model):
    rng = Random(1)
    text = f"{generate_text(rng, 2000, SYLLABLES['zu'])} {generate_text(rng, 9000, SYLLABLES['ka'])}"
    lang, margin, rejected = model.classify(text.upper().encode())
    assert (lang, rejected) == ("ka", False) and 0 < margin < 1


def test_low_margin_prediction_is_rejected_but_keeps_label(model):
    assert model.classify("ξψω".encode()) == ("ka", 0.0, True)


def test_classifies_edge_case_rows(spark, model):
    docs_df = edge_case_documents(spark)
    rows = rows_of(
        language.identify_languages(docs_df, model).select(
            "lang_pred", "score", "rejected"
        )
    )
    rows_without_letters = [*rows[:4], *rows[-2:]]
    assert rows_without_letters == [("und", 0.0, True)] * 6
    assert all(lang in SYLLABLES and 0 <= score <= 1 for lang, score, _ in rows[4:-2])


def test_single_language_model_is_certain_and_empty_model_is_undetermined(labelled):
    single_language_model = language.fit_languages(labelled.filter("lang = 'zu'"))
    assert single_language_model.classify(b"anything") == ("zu", 1.0, False)
    assert language.fit_languages(labelled.limit(0)).classify(b"anything") == (
        "und",
        0.0,
        True,
    )


def test_rejects_model_too_large_to_broadcast(labelled):
    with pytest.raises(ValueError, match="smaller dictionaries"):
        language.fit_languages(labelled, dictionary_bytes=language.MAX_MODEL_BYTES)


def test_held_out_accuracy(spark, sample_dir):
    labels = dict(query_duckdb(sample_dir, "SELECT doc_id, lang FROM documents"))
    held_out = jobs.document_languages(spark, sample_dir).filter("held_out").collect()
    assert len(held_out) == pytest.approx(len(labels) / 4, rel=0.1)
    assert sum(row.lang_pred != labels[row.doc_id] for row in held_out) <= 0.01 * len(
        held_out
    )
    assert sum(row.rejected for row in held_out) <= 0.01 * len(held_out)
