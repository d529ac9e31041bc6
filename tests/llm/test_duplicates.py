"""Test near-duplicate detection against brute-force pairwise comparison."""

from __future__ import annotations

import re
from itertools import combinations
from random import Random

import numpy as np
import pytest

from tallyhouse.llm import duplicates, jobs
from tallyhouse.llm.shingles import BitMinHash
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    documents,
    edge_case_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df, query_duckdb, rows_of


def brute_force_duplicate_groups(docs, shingle_size):
    shingles = {}
    for doc_id, text in docs:
        lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingles[doc_id] = {
            " ".join(words[start : start + shingle_size]) for start in starts
        }
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for (left_id, left), (right_id, right) in combinations(shingles.items(), 2):
        if (
            left
            and not left.isdisjoint(right)
            and 5 * len(left & right) >= 4 * len(left | right)
        ):
            merged = groups[left_id] | groups[right_id]
            groups.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(shingles[doc_id]), min(group), doc_id == min(group))
        for doc_id, group in groups.items()
    ]


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.random()}"
    return " ".join(words)


def test_jaccard_estimate_corrects_for_hash_collisions():
    def make_sequence_text(start):
        return " ".join(map(str, range(start, start + 600))).encode()

    for bits in (1, 2, 4):
        minhash = BitMinHash(shingle_words=1, permutations=1024, bits=bits)
        signatures = [
            minhash.sketch(make_sequence_text(start))[2] for start in (0, 200, 600)
        ]
        assert len(signatures[0]) == 1024 * bits // 8
        unpacked = minhash.unpack(signatures)
        assert minhash.estimates(unpacked[:1], unpacked)[0] == pytest.approx(
            [1, 0.5, 0], abs=0.1
        )


@pytest.mark.parametrize("size", [5, 50, 500])
def test_pairs_at_threshold_share_lsh_band_and_pass_estimate_filter(size):
    minhash = BitMinHash(shingle_words=1)
    for trial in range(300):
        words = [f"{trial}-{i}" for i in range(size)]
        full_sketch, subset_sketch = (
            minhash.sketch(" ".join(words[:n]).encode()) for n in (size, size * 4 // 5)
        )
        assert np.any(full_sketch[3] == subset_sketch[3])
        signatures = (
            minhash.unpack([sketch[2]]) for sketch in (full_sketch, subset_sketch)
        )
        assert minhash.estimates(*signatures) >= minhash.least_estimate


def test_varied_group_topologies_match_brute_force(spark, monkeypatch):
    """Use tiny blocks and tiles to force groups to be merged across their boundaries."""
    monkeypatch.setattr(duplicates, "BLOCK_NODES", 8)
    monkeypatch.setattr(duplicates, "TILE_NODES", 16)
    rng = Random(0)
    original = generate_text(rng, 150)
    shared_prefix = generate_text(rng, 60)
    edit_chain = [generate_text(rng, 150)]
    while len(edit_chain) < 60:
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 3))
    texts = [
        *(apply_random_edits(rng, original, rng.randint(1, 7)) for _ in range(200)),
        *[original, original.upper(), original.replace(" ", "\n ")] * 30,
        *(
            f"{shared_prefix} {generate_text(rng, rng.randint(1, 40))}"
            for _ in range(100)
        ),
        *edit_chain,
        *(generate_text(rng, 50) for _ in range(30)),
        # A pair exactly at the threshold (five and four shingles) and texts shorter than a shingle.
        *[
            "a b c d e f g h",
            "a b c d e f g",
            "a b",
            "A  b",
            "a b c",
            "É",
            "é",
            "",
            "",
            None,
        ],
    ]
    rng.shuffle(texts)
    result = duplicates.find_near_duplicate_groups(
        documents(spark, texts), BitMinHash(shingle_words=4)
    )
    assert_same_rows(rows_of(result), brute_force_duplicate_groups(enumerate(texts), 4))


def test_sample_data_groups_match_brute_force(spark, sample_dir):
    expected = brute_force_duplicate_groups(
        query_duckdb(sample_dir, "SELECT doc_id, text FROM documents"), 4
    )
    assert_same_rows(rows_of(jobs.duplicate_groups(spark, sample_dir)), expected)


def test_edge_case_rows_form_singleton_groups(spark):
    shingle_counts = [0, 0, 0, 1, 1, 1, 119_996]
    expected = [
        (doc_id, count, doc_id, True) for doc_id, count in enumerate(shingle_counts)
    ]
    result = duplicates.find_near_duplicate_groups(edge_case_documents(spark))
    assert_same_rows(rows_of(result), [*expected, expected[3], (None, 0, None, True)])


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(Random(1), 100)
    docs = [
        (2**63 - 1, text),
        (-(2**63), f"{text} more"),
        (7, "x"),
        (7, "x"),
        (8, None),
        (None, "x"),
    ]
    docs_df = with_conflicting_columns(
        create_df(spark, DOCUMENTS_SCHEMA, [(*row, "xx", None, 1) for row in docs])
    )
    rows = rows_of(docs_df)
    result = duplicates.drop_near_duplicates(docs_df)
    assert result.dtypes == docs_df.dtypes
    assert_same_rows(rows_of(result), [rows[1], rows[2], rows[4], rows[5]])
