"""Compression-based language identification.

Each language has a Zstandard raw-content dictionary built from its vocabulary. A text is assigned
the language whose dictionary compresses it best. The prediction is rejected if its margin over the
runner-up is too small.
"""

from __future__ import annotations

import string
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

import regex
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.frames import to_utf8_bytes, with_struct_fields
from tallyhouse.llm.tasks import make_broadcast_udf

UNDETERMINED = "und"
PREDICTION_SCHEMA = "lang_pred string, score double, rejected boolean"

# Compress in chunks, because in a long text the compressor's history outweighs any dictionary.
WORDS_PER_CHUNK = 128
# Without padding, a short chunk would be stored uncompressed, at the same size for every language.
PADDING = bytes(32)
# Exclude a word from a language's dictionary if it is this many times as frequent in another.
FOREIGN_WORD_RATIO = 4
MAX_WORD_BYTES = 1024
# Limit the total model size, because all dictionaries are broadcast.
MAX_MODEL_BYTES = 2**27

_LETTER_PATTERN = regex.compile(r"\p{L}")
_NEUTRAL_CHARS = (string.punctuation + string.digits).encode()
_NEUTRAL_TO_SPACE = bytes.maketrans(_NEUTRAL_CHARS, b" " * len(_NEUTRAL_CHARS))


@dataclass
class LanguageModel:
    """Per-language compression dictionaries and the minimum margin to accept a prediction."""

    dictionaries: Mapping[str, bytes]
    min_margin: float = 0.02

    def classify(self, text: bytes) -> tuple[str, float, bool]:
        """Classify a UTF-8 text and return `(language, margin, rejected)`."""
        decoded = text.decode(errors="replace")
        if not self.dictionaries or not _LETTER_PATTERN.search(decoded):
            return UNDETERMINED, 0.0, True
        chunks = _chunk_words(_extract_words(decoded))
        (best_size, language), *runners_up = sorted(
            (sum(len(compressor.compress(chunk)) for chunk in chunks), language)
            for language, compressor in self._compressors.items()
        )
        margin = 1 - best_size / runners_up[0][0] if runners_up else 1.0
        return language, margin, margin < self.min_margin

    @cached_property
    def _compressors(self) -> dict[str, zstandard.ZstdCompressor]:
        return {
            language: _build_compressor(content)
            for language, content in self.dictionaries.items()
        }

    def __reduce__(self):
        """Omit the cached compressors, which cannot be pickled. Each process rebuilds them."""
        return LanguageModel, (self.dictionaries, self.min_margin)


def fit_languages(
    labelled_docs: DataFrame,
    texts_per_language: int = 2000,
    dictionary_bytes: int = 2**15,
    min_margin: float = LanguageModel.min_margin,
) -> LanguageModel:
    """Build the dictionaries from the rows of `labelled_docs` with non-null `text` and `lang`.

    Each language is trained on about `texts_per_language` distinct full texts, sampled by hash. Its
    dictionary holds the words with the highest document frequency. The most frequent come last,
    where matches are cheapest to encode. With no labelled texts, the model has no languages.
    """
    spark = labelled_docs.sparkSession
    texts = labelled_docs.dropna(subset=["lang", "text"]).select(
        "lang", to_utf8_bytes("text").alias("text")
    )
    max_languages = MAX_MODEL_BYTES // dictionary_bytes
    text_counts = texts.groupBy("lang").agg(
        F.approx_count_distinct(F.xxhash64("text")).alias("texts")
    )
    collected_counts = text_counts.limit(max_languages + 1).toArrow()
    if len(collected_counts) > max_languages:
        raise ValueError(
            f"More than {max_languages} languages need smaller dictionaries."
        )

    sample = (
        texts.join(
            F.broadcast(spark.createDataFrame(collected_counts, text_counts.schema)),
            "lang",
        )
        .filter(F.pmod(F.xxhash64("text"), "texts") < texts_per_language)
        .distinct()
    )
    words_udf = make_broadcast_udf(spark, _extract_distinct_words, "array<string>")
    frequency_window = Window.partitionBy("lang").orderBy(
        F.desc("count"), F.xxhash64("word"), "word"
    )
    sorted_words = F.sort_array(F.collect_list(F.struct("used", "word")), asc=False)[
        "word"
    ]
    dictionaries = (
        sample.select(
            "lang", "texts", F.explode(words_udf(F.col("text"))).alias("word")
        )
        .groupBy("lang", "texts", "word")
        .count()
        .withColumn(
            "share", F.col("count") / F.least("texts", F.lit(texts_per_language))
        )
        .withColumn("top_share", F.max("share").over(Window.partitionBy("word")))
        .filter(FOREIGN_WORD_RATIO * F.col("share") > F.col("top_share"))
        .withColumn("used", F.sum(F.octet_length("word") + 1).over(frequency_window))
        .filter(F.col("used") <= dictionary_bytes)
        .groupBy("lang")
        .agg(F.array_join(sorted_words, " "))
    )
    contents = {
        lang: f" {content} ".encode() for lang, content in dictionaries.collect()
    }
    return LanguageModel(contents, min_margin)


def identify_languages(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add or replace `lang_pred`, `score` and `rejected`, using only each row's full text.

    `score` is the fraction of bytes the best dictionary saves over the runner-up (1 if there is
    none), and `rejected` is true if it is below the model's `min_margin`. Ties are broken by
    language name and rejected. Texts that are null or have no letters get `und` with a score of 0
    and are rejected, as are all texts if the model has no languages. Rows are neither shuffled nor
    dropped.
    """
    return with_struct_fields(
        docs,
        make_broadcast_udf(docs.sparkSession, model.classify, PREDICTION_SCHEMA)(
            to_utf8_bytes(text)
        ),
    )


def _extract_words(text: str) -> list[bytes]:
    """Split text into lowercase words, dropping language-neutral digits and punctuation."""
    return text.lower().encode().translate(_NEUTRAL_TO_SPACE).split()


def _extract_distinct_words(text: bytes) -> list[bytes]:
    words = set(_extract_words(text.decode(errors="replace")))
    return [word for word in words if len(word) <= MAX_WORD_BYTES]


def _chunk_words(words: list[bytes]) -> list[bytes]:
    """Split words into padded chunks and deduplicate within each chunk.

    Repeated words would compress equally well with every dictionary.
    """
    return [
        b" ".join(
            [PADDING, *dict.fromkeys(words[start : start + WORDS_PER_CHUNK]), PADDING]
        )
        for start in range(0, len(words), WORDS_PER_CHUNK)
    ]


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    """Build a compressor tuned to match even a two-letter word with its surrounding spaces."""
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_LAZY,
        min_match=4,
        search_log=3,
        window_log=18,
        hash_log=17,
        chain_log=16,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)
