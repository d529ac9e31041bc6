"""Jobs that run each corpus operator on a directory of tables, with one compact row per input."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import (
    bpe,
    capture_index,
    chat,
    duplicates,
    graph_search,
    language,
    mixing,
    nn_descent,
    quality_rules,
    toxicity,
    warc,
    weak_labels,
)
from tallyhouse.llm.frames import sample_labelled_docs
from tallyhouse.llm.shingles import BitMinHash
from tallyhouse.operators.sequences import with_row_numbers
from tallyhouse.runtime import resolve_output_folder
from tallyhouse.sources.formats import dataset_path

DEFAULT_TOKENIZER = "word_bpe_49k.json"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(dataset_path(data_dir, table_name))


def load_tokenizer(path: str | None = None) -> bpe.BpeTokenizer:
    """Load the tokenizer at `path`, or the default one from `$TOKENIZER_DIR` if none is given."""
    return bpe.BpeTokenizer.from_file(
        path or f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_TOKENIZER}"
    )


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the CRC32 of `doc_id` assigns a row to `fold`. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def assign_round_robin_weights(docs: DataFrame) -> DataFrame:
    """Assign weights 1, 2, 3, 1, ... to the sources, ordered by name with nulls last."""
    sources = docs.select("source").distinct()
    numbered_sources = with_row_numbers(sources, "number", F.asc_nulls_last("source"))
    return numbered_sources.select(
        "source", ((F.col("number") - 1) % 3 + 1).alias("weight")
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    bpe_tokenizer = load_tokenizer(tokenizer)
    encoded = bpe.encode(
        read_table(spark, data_dir, "documents"), bpe_tokenizer, packed=True
    )
    return bpe.decode(encoded, bpe_tokenizer).select(
        "doc_id",
        (F.octet_length("token_ids") / bpe.TOKEN_ID_DTYPE.itemsize)
        .cast("bigint")
        .alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near duplicates (four-word shingles, 0.8 similarity) and mark one per group as kept."""
    docs = read_table(spark, data_dir, "documents")
    return duplicates.find_near_duplicate_groups(docs, BitMinHash(shingle_words=4))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language classifier on 75% of the documents and classify every document."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", in_fold(2, 4)
    )
    model = language.fit_languages(docs.filter(~F.col("held_out")))
    predictions = language.identify_languages(docs, model)
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality scorer using only heuristic labels and score every document."""
    docs = read_table(spark, data_dir, "documents")
    scored = weak_labels.score_quality(docs, weak_labels.fit_quality(docs))
    return scored.select("doc_id", "score", "kept")


def rule_verdicts(
    spark: SparkSession, data_dir: str, trusted_texts: int = 20_000
) -> DataFrame:
    """Evaluate every document against the base rules and a sample of high-quality texts."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    positive_labels = labels.filter(F.col("quality") == 1).select(
        "doc_id", F.lit(1).alias("label")
    )
    ratios = quality_rules.fit_ngram_ratios(
        sample_labelled_docs(docs, positive_labels, trusted_texts), docs
    )
    rule_results = quality_rules.apply_quality_rules(
        docs.select("doc_id", "text"), ratios
    )
    return rule_results.select(
        *rule_results.drop("text", "log_ratio").columns, "log_ratio"
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format every conversation as ChatML, with loss flags and a turn-order validation result."""
    return chat.format_conversations(read_table(spark, data_dir, "conversations"))


def archived_pages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Archive and index all pages, then read each back by URL and return its record metadata."""
    pages = read_table(spark, data_dir, "pages")
    output_dir = resolve_output_folder(spark, out_dir)
    archive_dir = f"{output_dir}/archives"
    index_dir = f"{output_dir}/index"
    capture_index.build_index(warc.write_archives(pages, archive_dir), index_dir)

    records = warc.read_records(
        capture_index.lookup_captures(pages, index_dir), archive_dir
    )
    record_metadata = records.withColumn(
        "payload_bytes", F.length("payload").cast("bigint")
    ).drop("payload")
    return warc.resolve_revisits(record_metadata, "payload_bytes").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a corpus-sized mix with round-robin source weights and return per-document usage."""
    docs = read_table(spark, data_dir, "documents")
    return mixing.plan_mix(docs, assign_round_robin_weights(docs)).usage()


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity classifier on 80% of the labels and score every document."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    is_held_out = in_fold(0, 5)
    model = toxicity.fit_toxicity(docs, labels.filter(~is_held_out))
    predictions = toxicity.score_toxicity(docs, model)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted", "passages"
    )


def nearest_vectors(
    spark: SparkSession, data_dir: str, k: int = 10, every: int = 100
) -> DataFrame:
    """Index all embeddings and find the neighbours of each id that is a multiple of `every`."""
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % every == 0)
    result = graph_search.find_nearest_neighbours(
        nn_descent.build_graph(embeddings), queries, k
    )
    return result.neighbours.withColumn("measured_recall", F.lit(result.recall))


JOBS = (
    token_digests,
    duplicate_groups,
    document_languages,
    quality_scores,
    rule_verdicts,
    formatted_chats,
    archived_pages,
    source_mix,
    toxicity_scores,
    nearest_vectors,
)
