"""From raw documents to token ids: filter, deduplicate, mix and encode.

Each stage takes a SparkSession, the previous stage's output DataFrame, and the input table
directory. Every stage except the last preserves the columns of the `documents` table.

    spark-submit corpus_pipeline.py INPUT OUTPUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse import build_session
from tallyhouse.llm import bpe, duplicates, language, mixing, toxicity
from tallyhouse.llm.frames import filter_by_text
from tallyhouse.llm.jobs import load_tokenizer, read_table, assign_round_robin_weights
from tallyhouse.runtime import resolve_output_folder, scratch_scope


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents for which compression-based language identification is inconclusive."""
    model = language.fit_languages(docs)
    return filter_by_text(
        docs, lambda df: language.identify_languages(df, model), "NOT rejected"
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic at a probability threshold of 0.5."""
    model = toxicity.fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return filter_by_text(
        docs, lambda df: toxicity.score_toxicity(df, model), "predicted = 0"
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (80% similarity on five-word shingles)."""
    return duplicates.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight, preserving the corpus size."""
    return mixing.plan_mix(docs, assign_round_robin_weights(docs)).documents(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the BPE token ids and token count for each document in the mixed corpus."""
    n_tokens = F.size("token_ids").cast("bigint").alias("n_tokens")
    return bpe.encode(docs, load_tokenizer()).select(
        "doc_id", "source", n_tokens, "token_ids"
    )


STAGES = [
    ("language", keep_identified_languages),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents`, writing each output to Parquet, and return the final result.

    `out_dir` must not contain prior results. Defaults to a new directory in `spark.checkpoint.dir`.
    """
    docs = read_table(spark, sf_dir, "documents")
    output_path = resolve_output_folder(spark, out_dir)
    for stage_name, stage in STAGES:
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(
                f"{output_path}/{stage_name}.parquet"
            )
        docs = read_table(spark, output_path, stage_name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "input", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the result of each stage")
    folders = parser.parse_args()
    run(build_session(), folders.input, folders.output)
