"""A two-level index that maps URLs to the locations of their WARC records.

The lower level has one CDXJ line per capture, sorted by reversed-host key and compressed in blocks.
The upper level is a sparse block index with the first key and byte range of each block. A lookup
binary searches the block index, then range reads only the blocks that may contain the key.

Both levels are sharded, one shard per sort task, so no executor needs the entire block index.
"""

from __future__ import annotations

import gzip
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import groupby, islice
from operator import itemgetter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.files import as_uri
from tallyhouse.llm.blobs import BlobWriter, BlobStore
from tallyhouse.llm.tasks import map_rows, force_repartition
from tallyhouse.llm.urls import reversed_host, sort_key, to_target_uri
from tallyhouse.llm.warc import CAPTURE_SCHEMA
from tallyhouse.sources.formats import dataset_path, read_dataset

SHARD_SCHEMA = "first_key binary, blocks string, directory string"
BLOCK_READ_SCHEMA = "prefix binary, blocks string, offset bigint, length bigint"

# This byte never occurs in UTF-8, so it sorts after every continuation of a prefix.
_MAX_KEY_SENTINEL = b"\xff"


def build_index(
    captures_df: DataFrame, index_dir: str, block_lines: int = 1000
) -> None:
    """Index the captures returned by `write_archives`. `index_dir` must not already hold an index.

    Sorting on the full line lets even the captures of a single URL spread across shards.
    """
    uri = as_uri(captures_df.sparkSession, index_dir)
    timestamp = F.regexp_replace("date", r"\D", "")
    line = F.concat_ws(" ", sort_key(F.col("url")), timestamp, F.to_json(F.struct("*")))
    lines_df = captures_df.select(line.cast("binary").alias("line")).orderBy("line")
    shards_df = map_rows(
        lines_df, lambda rows: _write_shard(rows, uri, block_lines), SHARD_SCHEMA
    )
    shards_df.write.parquet(dataset_path(index_dir, "shards"))


def lookup_captures(
    urls_df: DataFrame, index_dir: str, match_type: str = "exact"
) -> DataFrame:
    """Look up each `url`, returning the `matched` key prefix and the `CAPTURE_SCHEMA` columns.

    `match_type` is `exact`, `prefix` (of the path), `host` or `domain` (including subdomains).
    URLs are deduplicated by key. A null URL matches pages that had no URL, and an unknown URL
    returns no rows.
    """
    spark = urls_df.sparkSession
    uri = as_uri(spark, index_dir)
    shard_rows = (
        read_dataset(spark, index_dir, "shards", SHARD_SCHEMA).toArrow().to_pylist()
    )
    shards = spark.sparkContext.broadcast(
        sorted(shard_rows, key=itemgetter("first_key"))
    )

    uris_df = urls_df.select(
        to_target_uri(F.make_valid_utf8("url")).alias("uri")
    ).distinct()
    prefixes = _build_key_prefixes(F.col("uri"), match_type).cast("array<binary>")
    prefixes_df = (
        uris_df.select(F.explode(prefixes).alias("prefix")).distinct().orderBy("prefix")
    )
    reads_df = map_rows(
        prefixes_df,
        lambda rows: _locate_blocks(rows, uri, shards.value),
        BLOCK_READ_SCHEMA,
    )
    sorted_reads_df = force_repartition(
        reads_df, "blocks", "offset"
    ).sortWithinPartitions("blocks", "offset")
    matches_df = map_rows(
        sorted_reads_df,
        lambda rows: _search_blocks(rows, uri),
        "matched string, capture string",
    )
    return matches_df.select(
        "matched", F.inline(F.array(F.from_json("capture", CAPTURE_SCHEMA)))
    )


def find_partitions_for_prefix(prefix: bytes, first_keys: Sequence[bytes]) -> range:
    """Return the indices of the sorted range partitions that may contain a key with `prefix`."""
    start = max(bisect_left(first_keys, prefix) - 1, 0)
    return range(start, bisect_left(first_keys, prefix + _MAX_KEY_SENTINEL))


def _build_key_prefixes(uri: Column, match_type: str) -> Column:
    """Return the key prefixes of the index lines that match `uri`."""
    match_rules = {
        "exact": (sort_key, [" "]),
        "prefix": (sort_key, [""]),
        "host": (reversed_host, [")", ":"]),
        "domain": (reversed_host, [")", ":", ","]),
    }
    if match_type not in match_rules:
        raise ValueError(
            f"Unknown match {match_type!r}; choose from {', '.join(match_rules)}."
        )
    key_fn, suffixes = match_rules[match_type]
    return F.array(*(F.concat(key_fn(uri), F.lit(suffix)) for suffix in suffixes))


def _write_shard(rows: Iterator[dict], uri: str, block_lines: int) -> Iterator[dict]:
    lines = (row["line"] for row in rows)
    block = list(islice(lines, block_lines))
    if not block:
        return
    first_line = block[0]
    block_writer = BlobWriter(BlobStore(uri), ".cdx.gz")
    index_writer = BlobWriter(BlobStore(uri), ".idx")
    while block:
        byte_range = block_writer.append(
            gzip.compress(b"\n".join([*block, b""]), 6, mtime=0)
        )
        key, timestamp, _ = block[0].split(b" ", 2)
        index_writer.append(b"%b %b\t%d\t%d\n" % (key, timestamp, *byte_range))
        block = list(islice(lines, block_lines))
    yield {
        "first_key": first_line,
        "blocks": block_writer.publish(),
        "directory": index_writer.publish(),
    }


def _locate_blocks(
    rows: Iterable[dict], uri: str, shards: Sequence[dict]
) -> Iterator[dict]:
    """Yield the blocks to read for each prefix. Sorted input lets cached indexes be reused."""

    @lru_cache(2)
    def load_block_index(shard: int) -> list[tuple[bytes, ...]]:
        with BlobStore(uri).open(shards[shard]["directory"]) as file:
            return list(
                zip(*(entry.split(b"\t") for entry in file.read().splitlines()))
            )

    shard_keys = [shard["first_key"] for shard in shards]
    for row in rows:
        for shard in find_partitions_for_prefix(row["prefix"], shard_keys):
            keys, offsets, lengths = load_block_index(shard)
            for block in find_partitions_for_prefix(row["prefix"], keys):
                byte_range = {
                    "offset": int(offsets[block]),
                    "length": int(lengths[block]),
                }
                yield row | byte_range | {"blocks": shards[shard]["blocks"]}


def _search_blocks(reads: Iterable[dict], uri: str) -> Iterator[dict]:
    block_key = itemgetter("blocks", "offset", "length")
    for (name, offset, length), block_reads in groupby(reads, block_key):
        with BlobStore(uri).open(name) as file:
            lines = gzip.decompress(file.read_at(length, offset)).splitlines()
        for prefix in map(itemgetter("prefix"), block_reads):
            for line in lines[
                bisect_left(lines, prefix) : bisect_left(
                    lines, prefix + _MAX_KEY_SENTINEL
                )
            ]:
                yield {"matched": prefix, "capture": line.split(b" ", 2)[2]}
