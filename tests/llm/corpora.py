"""Small synthetic corpora for tests."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)

LONG_TEXT = " ".join(f"w{i % 9973} x{i}" for i in range(60_000))
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "7 ?!",
    "Ünï\xa0cödé 中文 😀\0",
    "a" * 100_000,
    LONG_TEXT,
]

# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = (
    "score KEPT row node label bucket size weight count col pos key rank words content a.b"
).split()


def generate_text(
    rng: Random, num_words: int, syllables: str = "ka ri to mu se na lo pe vi da"
) -> str:
    """Generate random text in which each word consists of one to four of the given syllables."""
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return create_df(spark, "doc_id BIGINT, text STRING", enumerate(texts))


def edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create a DataFrame of `EDGE_CASE_TEXTS`, using each text's index as its ID.

    Also includes a duplicate row, an all-null document and the conflicting columns.
    """
    rows = [
        (doc_id, text, "xx", "web", None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    return with_conflicting_columns(
        create_df(spark, DOCUMENTS_SCHEMA, [*rows, rows[3], (None,) * 5])
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra")))
