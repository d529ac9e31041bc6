"""Test the token automaton against naive BPE and the tokenizer against the `tokenizers` library."""

from __future__ import annotations

import json
import os
import sys
from itertools import product
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyhouse.llm import bpe
from tallyhouse.llm.automaton import TokenAutomaton
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, edge_case_documents
from tests.support import rows_of

SYMBOLS = 2
DETERMINISTIC_SETTINGS = settings(
    max_examples=300, deadline=None, derandomize=True, database=None
)


def tokenizer_file(name):
    return Path(os.environ["TOKENIZER_DIR"]) / f"{name}.json"


@pytest.fixture(scope="module", params=["word_bpe_49k", "byte_bpe_50k"])
def tokenizers(request):
    """Load our tokenizer and the reference tokenizer from the same file."""
    path = tokenizer_file(request.param)
    return bpe.BpeTokenizer.from_file(path), Tokenizer.from_file(str(path))


@st.composite
def merge_lists(draw):
    """Generate arbitrary merge rules, including self-merges and unreachable merges."""
    num_merges = draw(st.integers(0, 10))
    return [
        (draw(st.integers(0, token - 1)), draw(st.integers(0, token - 1)), token)
        for token in range(SYMBOLS, SYMBOLS + num_merges)
    ]


def naive_bpe_merge(word, merges):
    tokens = list(word)
    for left, right, merged in merges:
        for i in range(len(tokens)):
            if tokens[i : i + 2] == [left, right]:
                tokens[i : i + 2] = [merged]
    return tokens


@DETERMINISTIC_SETTINGS
@given(merge_lists(), st.lists(st.integers(0, SYMBOLS - 1), max_size=30))
def test_automaton_path_matches_naive_bpe(merges, word):
    assert TokenAutomaton(range(SYMBOLS), merges).path(word) == naive_bpe_merge(
        word, merges
    )


@settings(DETERMINISTIC_SETTINGS, max_examples=40)
@given(merge_lists())
def test_automaton_accepts_only_canonical_tokenizations(merges):
    automaton = TokenAutomaton(range(SYMBOLS), merges)
    token_symbols = [[0], [1]]
    for left, right, _ in merges:
        token_symbols.append(token_symbols[left] + token_symbols[right])
    for tokens in product(range(len(token_symbols)), repeat=3):
        word = [symbol for token in tokens for symbol in token_symbols[token]]
        assert automaton.accepts(tokens) == (
            naive_bpe_merge(word, merges) == list(tokens)
        )


def assert_matches_reference_tokenizer(tokenizers, text):
    tokenizer, reference = tokenizers
    expected_ids = reference.encode(text, add_special_tokens=False).ids
    assert tokenizer.encode(text.encode()).tolist() == expected_ids
    assert tokenizer.decode(expected_ids) == reference.decode(
        expected_ids, skip_special_tokens=False
    )


@DETERMINISTIC_SETTINGS
@given(
    st.lists(
        st.sampled_from(
            [*"aeIn'sΣİß12 \n\t\x1c\x85\xa0!.-中😀", "\N{COMBINING ACUTE ACCENT}"]
        )
        | st.sampled_from(
            ["<|endoftext|>", "<|ENDOFTEXT|>", "<|startoftext|>", "'ll", "</w>"]
        )
        | st.text(max_size=3)
    )
)
def test_encode_and_decode_match_reference(tokenizers, parts):
    assert_matches_reference_tokenizer(tokenizers, "".join(parts))


def test_tokenization_matches_reference_across_unicode_ranges(tokenizers):
    code_points = [
        *range(0x400),
        *range(0x400, 0xD800, 37),
        *range(0xE000, sys.maxunicode, 499),
    ]
    assert_matches_reference_tokenizer(
        tokenizers, " ".join(f"a{chr(n)}1 {chr(n)} !{chr(n)}" for n in code_points)
    )


@pytest.mark.parametrize("packed", [False, True])
def test_encodes_edge_case_rows_without_truncation(spark, tokenizers, packed):
    tokenizer, reference = tokenizers
    result = bpe.decode(
        bpe.encode(edge_case_documents(spark), tokenizer, packed=packed), tokenizer
    )
    rows = rows_of(result.select("text", "token_ids", "decoded"))
    assert len(rows) == len(EDGE_CASE_TEXTS) + 2
    for text, token_ids, decoded in rows:
        expected_ids = reference.encode(text or "", add_special_tokens=False).ids
        assert token_ids == (
            b"".join(n.to_bytes(4, "little") for n in expected_ids)
            if packed
            else expected_ids
        )
        assert decoded == reference.decode(expected_ids, skip_special_tokens=False)


def test_handles_invalid_utf8_invalid_ids_and_empty_input(spark):
    tokenizer = bpe.BpeTokenizer.from_file(tokenizer_file("byte_bpe_50k"))
    # Synthetic text with a deliberately invalid UTF-8 byte.
    corrupt_df = spark.range(1).select(
        F.unhex(F.lit("61ff62")).cast("string").alias("text")
    )
    assert bpe.decode(bpe.encode(corrupt_df, tokenizer), tokenizer).select(
        "decoded"
    ).first() == ("a\N{REPLACEMENT CHARACTER}b",)
    assert (tokenizer.decode(None), tokenizer.decode([64, None, -1, 10**6])) == (
        "",
        "a",
    )
    assert bpe.encode(documents(spark, []), tokenizer).collect() == []


@pytest.mark.parametrize(
    "change",
    [
        {"normalizer": {"type": "NFKC"}},
        {"pre_tokenizer": {"type": "Whitespace"}},
        {"decoder": {"type": "Fuse"}},
    ],
)
def test_rejects_unsupported_tokenizer_config(change):
    with pytest.raises(ValueError):
        bpe.BpeTokenizer(
            json.loads(tokenizer_file("word_bpe_49k").read_text()) | change
        )


def test_rejects_out_of_order_merges():
    with pytest.raises(ValueError, match="Merge 0"):
        TokenAutomaton([0], [(1, 0, 2), (0, 0, 1)])
