"""Test that each stage consumes the previous stage's output and every job handles empty tables."""

from __future__ import annotations

import os
import runpy
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tallyhouse.llm import jobs
from tests.llm.corpora import edge_case_documents
from tests.llm.test_duplicates import brute_force_duplicate_groups
from tests.support import assert_same_rows, query_duckdb, rows_of


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{jobs.DEFAULT_TOKENIZER}"
    )


@pytest.fixture(scope="module")
def empty_corpus(sample_dir, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("empty_corpus")
    for table_name in ("documents", "labels", "pages", "conversations", "embeddings"):
        schema = pq.read_schema(f"{sample_dir}/{table_name}.parquet")
        pq.write_table(schema.empty_table(), corpus_dir / f"{table_name}.parquet")
    return str(corpus_dir)


def test_pipeline_applies_every_stage(spark, sample_dir, tmp_path, library):
    tokenized = rows_of(corpus_pipeline.run(spark, sample_dir, str(tmp_path)))
    raw = query_duckdb(sample_dir, "FROM documents")
    identified, clean, deduplicated, mixed = (
        query_duckdb(tmp_path, f"FROM {name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    )
    assert set(mixed) < set(deduplicated) < set(clean) < set(identified) <= set(raw)
    assert len(identified) > 0.99 * len(raw)

    labels = dict(query_duckdb(sample_dir, "SELECT doc_id, toxic FROM labels"))
    retained = set(clean)
    outcomes = [
        (labels[row[0]], row in retained) for row in identified if row[0] in labels
    ]
    assert (
        np.mean([is_retained for is_toxic, is_retained in outcomes if is_toxic]) < 0.4
    )
    assert (
        np.mean([is_retained for is_toxic, is_retained in outcomes if not is_toxic])
        > 0.99
    )

    groups = brute_force_duplicate_groups([row[:2] for row in clean], 5)
    assert sorted(row[0] for row in deduplicated) == sorted(
        row[0] for row in groups if row[3]
    )

    word_counts = [
        sum(len(row[1].split()) for row in rows) for rows in (mixed, deduplicated)
    ]
    assert 0.98 * word_counts[1] < word_counts[0] <= word_counts[1] and max(
        Counter(mixed).values()
    ) in (2, 3)

    expected_ids = {
        row: library.encode(row[1], add_special_tokens=False).ids for row in set(mixed)
    }
    assert_same_rows(
        tokenized,
        [(row[0], row[3], len(expected_ids[row]), expected_ids[row]) for row in mixed],
    )


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:2]])
def test_filter_stage_does_not_modify_edge_case_rows(spark, empty_corpus, stage):
    docs_df = edge_case_documents(spark)
    filtered_df = stage(spark, docs_df, empty_corpus)
    assert filtered_df.dtypes == docs_df.dtypes
    assert Counter() < Counter(rows_of(filtered_df)) <= Counter(rows_of(docs_df))


def test_token_digests_match_reference_tokenizer(spark, sample_dir, library):
    expected = []
    for doc_id, text in query_duckdb(sample_dir, "SELECT doc_id, text FROM documents"):
        token_ids = library.encode(text, add_special_tokens=False).ids
        payloads = (
            np.array(token_ids, "<u4").tobytes(),
            library.decode(token_ids, False).encode(),
        )
        expected.append(
            (
                doc_id,
                len(token_ids),
                *(sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert_same_rows(rows_of(jobs.token_digests(spark, sample_dir)), expected)


def test_job_runs_from_cli(spark, sample_dir, tmp_path, monkeypatch):
    monkeypatch.setattr("tallyhouse.cli.build_session", lambda: spark)
    monkeypatch.setattr(
        "sys.argv", ["llm", "formatted_chats", sample_dir, str(tmp_path)]
    )
    runpy.run_module("tallyhouse.llm", run_name="__main__")
    expected = query_duckdb(
        sample_dir, "SELECT DISTINCT conv_id, NULL FROM conversations"
    )
    assert_same_rows(
        query_duckdb(tmp_path, "SELECT conv_id, error FROM formatted_chats"), expected
    )


@pytest.mark.parametrize("job", [*jobs.JOBS, corpus_pipeline.run])
def test_empty_tables_produce_empty_results(spark, empty_corpus, job):
    assert job(spark, empty_corpus).collect() == []
