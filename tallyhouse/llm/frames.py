"""DataFrame helpers shared by the corpus operators. None of them runs Python on executors."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.runtime import materialize

# In Spark regexes, whitespace means space and the control characters from tab to carriage return.
WORD_PATTERN = r"\S+"


def text_or_empty(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def to_utf8_bytes(column: str) -> Column:
    """Cast a text column to binary, treating null as empty.

    Unlike a string, binary data can be passed to Python even if it is malformed UTF-8.
    """
    return text_or_empty(column).cast("binary")


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row even if `func` uses it in a lambda."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def quoted(name: str) -> str:
    """Quote a column name with backticks so that special characters are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Append the fields of `struct` as columns, replacing existing columns with the same names.

    Unpacking through a generator prevents the optimizer from re-evaluating `struct` for a filter.
    """
    fields = F.inline(F.array(struct))
    other_columns = df.drop(*df.select(fields).columns).columns
    return df.select(*map(quoted, other_columns), fields)


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, sample_size: int
) -> DataFrame:
    """Sample up to `sample_size` ids from `labels` and return their documents' `text` and `label`.

    `labels` has `doc_id` and `label`. Null ids and labels are ignored, and an id with multiple
    labels gets the maximum. The ids are sampled by hash and broadcast, so no text is shuffled.
    """
    valid_labels = labels.dropna(subset=["doc_id", "label"])
    deduped_labels = valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    sampled_labels = materialize(
        deduped_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_size)
    )
    return (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .drop("doc_id")
    )


def filter_by_text(
    docs: DataFrame, scorer: Callable[[DataFrame], DataFrame], condition: str
) -> DataFrame:
    """Apply `scorer` to `text` and return the original rows whose result satisfies `condition`."""
    row_struct = F.struct(*map(quoted, docs.columns)).alias("row")
    return scorer(docs.select("text", row_struct)).filter(condition).select("row.*")
