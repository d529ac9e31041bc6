"""Byte-level BPE encoding and decoding of whole texts, using a compiled tokenization automaton."""

from __future__ import annotations

import json
import re
import struct
from collections.abc import Sequence
from pathlib import Path
from typing import Any

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.automaton import TokenAutomaton
from tallyhouse.llm.frames import to_utf8_bytes
from tallyhouse.llm.splitting import BYTE_TO_UNICODE, WordSplitter, as_bytes
from tallyhouse.llm.tasks import make_broadcast_udf

TOKEN_ID_DTYPE = np.dtype("<u4")
WORD_CACHE_SIZE = 600_000
MAX_CACHED_WORD_LENGTH = 40


class BpeTokenizer:
    """A tokenizer built from a `tokenizer.json` config, with its merges compiled into an automaton.

    Output matches the `tokenizers` library without post-processing, truncation or padding.
    Configs for which it might differ raise a `ValueError`.
    """

    def __init__(self, config: dict[str, Any]):
        _check_supported(config)
        self._splitter = WordSplitter(config)
        self._remembered: dict[str, bytes] = {}

        model = config["model"]
        vocab = model["vocab"]
        word_suffix = model.get("end_of_word_suffix") or ""
        self._inner_symbols = [vocab[label] for label in BYTE_TO_UNICODE]
        self._final_symbols = [vocab[label + word_suffix] for label in BYTE_TO_UNICODE]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self.automaton = TokenAutomaton(
            sorted({*self._inner_symbols, *self._final_symbols}),
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs],
        )

        self._specials = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._specials, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        to_bytes, self._gap = (
            (as_bytes, b"") if config["decoder"] else (str.encode, b" ")
        )
        self._labels = {
            token: to_bytes(label) for label, token in (vocab | self._specials).items()
        }

    @classmethod
    def from_file(cls, path: str | Path) -> BpeTokenizer:
        """Load a tokenizer from a JSON config file, which only needs to exist on the driver."""
        return cls(json.loads(Path(path).read_text("utf-8")))

    def encode(self, text: bytes) -> np.ndarray:
        """Encode UTF-8 text as an array of token ids."""
        return np.frombuffer(self.encode_packed(text), TOKEN_ID_DTYPE).astype(np.int32)

    def encode_packed(self, text: bytes) -> bytes:
        """Encode UTF-8 text as token ids packed into little-endian unsigned 32-bit integers."""
        get_cached, packed = self._remembered.get, []
        for index, part in enumerate(
            self._special.split(text.decode(errors="replace"))
        ):
            if index % 2:
                packed.append(struct.pack("<I", self._specials[part]))
            else:
                packed += [
                    get_cached(word) or self._word(word)
                    for word in self._splitter.words(part)
                ]
        return b"".join(packed)

    def decode(self, tokens: bytes | Sequence[int | None] | None) -> str:
        """Decode packed or unpacked token ids to text."""
        if isinstance(tokens, bytes):
            tokens = np.frombuffer(tokens, TOKEN_ID_DTYPE).tolist()
        labels = filter(None, map(self._labels.get, tokens or ()))
        return self._gap.join(labels).decode(errors="replace")

    def _word(self, word: str) -> bytes:
        word_bytes = word.encode()
        inner_symbols = self._inner_symbols
        symbols = [inner_symbols[byte] for byte in word_bytes]
        symbols[-1] = self._final_symbols[word_bytes[-1]]
        tokens = self.automaton.path(symbols)
        packed = struct.pack(f"<{len(tokens)}I", *tokens)
        if len(self._remembered) >= WORD_CACHE_SIZE:
            self._remembered.clear()
        if len(word) <= MAX_CACHED_WORD_LENGTH:
            self._remembered[word] = packed
        return packed


def encode(
    df: DataFrame, tokenizer: BpeTokenizer, text_col: str = "text", packed: bool = False
) -> DataFrame:
    """Add or replace `token_ids`: an array, or binary little-endian 32-bit integers if `packed`.

    Each row is encoded independently and in full, without a shuffle, so duplicates are preserved
    and empty input gives empty output. Null text produces no tokens, and invalid UTF-8 is treated
    as U+FFFD. Special token strings in the text are encoded as those tokens.
    """
    encode_fn, return_type = (
        (tokenizer.encode_packed, "binary")
        if packed
        else (tokenizer.encode, "array<int>")
    )
    return df.withColumn(
        "token_ids",
        make_broadcast_udf(df.sparkSession, encode_fn, return_type)(
            to_utf8_bytes(text_col)
        ),
    )


def decode(
    df: DataFrame, tokenizer: BpeTokenizer, token_ids_col: str = "token_ids"
) -> DataFrame:
    """Add or replace `decoded`: the text of packed or unpacked ids, including special tokens.

    Null decodes to an empty string, and unknown ids are skipped. If the tokenizer config has no
    decoder, the raw token strings are joined with spaces.
    """
    decode_udf = make_broadcast_udf(df.sparkSession, tokenizer.decode, "string")
    return df.withColumn("decoded", decode_udf(F.col(token_ids_col)))


def _check_supported(config: dict[str, Any]) -> None:
    model = config["model"]
    decoder = config["decoder"]
    unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    if model["type"] != "BPE" or any(map(model.get, unsupported_options)):
        raise ValueError(
            f"The model must be BPE without {', '.join(unsupported_options)}."
        )
    if decoder and decoder["type"] != "ByteLevel":
        raise ValueError(f"Unsupported decoder: {decoder}")
    for token in config["added_tokens"]:
        has_match_options = any(map(token.get, ("single_word", "lstrip", "rstrip")))
        is_normalized = token["normalized"] and config["normalizer"]
        if has_match_options or is_normalized or not token["content"].isascii():
            raise ValueError(f"Added tokens must be ASCII and match verbatim: {token}")
