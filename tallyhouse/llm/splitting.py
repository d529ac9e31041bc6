"""Pre-tokenization: split text into the words a byte-level BPE tokenizer encodes separately."""

from __future__ import annotations

import json
import re
from typing import Any

import regex
from tokenizers import Tokenizer

# The ByteLevel pre-tokenizer's built-in word pattern, and a variant that drops whitespace.
BYTE_LEVEL_WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
BARE_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Byte-level vocabularies map printable Latin-1 bytes to themselves and the rest to U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
BYTE_TO_UNICODE = [
    chr(byte if byte in _PRINTABLE_BYTES else 256 + _NON_PRINTABLE_BYTES.index(byte))
    for byte in range(256)
]
_UNICODE_TO_BYTE = {ord(char): byte for byte, char in enumerate(BYTE_TO_UNICODE)}

# Neither pattern extends a word into trailing whitespace, so these chunks can be split separately.
_CHUNK_PATTERN = regex.compile(r"\s*\S+|\s+")
_NON_LATIN_PATTERN = re.compile(r"[^\x00-\u017f]")

_NFC = {"type": "NFC"}
_LOWERCASE = {"type": "Lowercase"}
_WHITESPACE_NORMALIZER = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}
_BARE_WORD_PRE_TOKENIZER = {
    "type": "Split",
    "pattern": {"Regex": BARE_WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}


class WordSplitter:
    """Applies the normaliser and pre-tokenizer from a `tokenizer.json` config.

    Latin text is split in Python. For other characters, letter classes, casing and composition
    depend on the Unicode version, so chunks containing them fall back to the `tokenizers` library.
    """

    def __init__(self, config: dict[str, Any]):
        """Parse the tokenizer config, raising `ValueError` if it has unsupported steps."""
        normalisers = _steps(config["normalizer"], "normalizers")
        *split_steps, last_step = _steps(config["pre_tokenizer"], "pretokenizers") or [
            {"type": None}
        ]
        if last_step["type"] != "ByteLevel" or last_step["add_prefix_space"]:
            raise ValueError(
                "The pre-tokenizer must be byte-level and add no prefix space."
            )
        if not split_steps and last_step.get("use_regex", True):
            pattern, allowed_steps = BYTE_LEVEL_WORD_PATTERN, [_NFC]
        elif split_steps == [_BARE_WORD_PRE_TOKENIZER] and not last_step.get(
            "use_regex", True
        ):
            pattern, allowed_steps = BARE_WORD_PATTERN, [_NFC, _WHITESPACE_NORMALIZER]
        else:
            raise ValueError(f"Unsupported pre-tokenizer: {config['pre_tokenizer']}")
        if any(step not in (*allowed_steps, _LOWERCASE) for step in normalisers):
            raise ValueError(f"Unsupported normaliser: {config['normalizer']}")

        self._word = regex.compile(pattern)
        self._lower = _LOWERCASE in normalisers
        empty_model = {"type": "BPE", "vocab": {}, "merges": []}
        tokenizer = Tokenizer.from_str(json.dumps(config | {"model": empty_model}))
        self._normaliser = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer

    def words(self, text: str) -> list[str]:
        """Return the normalised words of a text, in order."""
        if not _NON_LATIN_PATTERN.search(text):
            return self._word.findall(text.lower() if self._lower else text)
        chunks = _CHUNK_PATTERN.findall(text)
        if len(chunks) > 1:
            return [word for chunk in chunks for word in self.words(chunk)]
        if self._normaliser:
            text = self._normaliser.normalize_str(text)
        return [
            as_bytes(word).decode()
            for word, _ in self._pre_tokenizer.pre_tokenize_str(text)
        ]


def as_bytes(label: str) -> bytes:
    """Convert a string of `BYTE_TO_UNICODE` characters back to raw bytes."""
    return label.translate(_UNICODE_TO_BYTE).encode("latin-1")


def _steps(stage: dict[str, Any] | None, steps_key: str) -> list[dict[str, Any]]:
    return stage.get(steps_key, [stage]) if stage else []
