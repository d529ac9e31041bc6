"""Write pages to WARC 1.1 archives (ISO 28500) and read records back by byte range.

Each record is a separate gzip member, so any WARC tool can read the files sequentially, and a
single record can be fetched by its offset and length. `capture_index` looks those up by URL.
"""

import base64
import gzip
import hashlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from itertools import chain, groupby
from operator import itemgetter
from uuid import UUID

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.files import as_uri
from tallyhouse.llm.blobs import BlobWriter, BlobStore
from tallyhouse.llm.frames import to_utf8_bytes
from tallyhouse.llm.tasks import map_rows, force_repartition
from tallyhouse.llm.urls import to_target_uri
from tallyhouse.runtime import materialize

CAPTURE_SCHEMA = (
    "url string, date string, page_id bigint, record_type string, payload_digest string,"
    " file string, offset bigint, length bigint"
)
RECORD_SCHEMA = (
    "record_id string, record_type string, page_id bigint, url string, date string,"
    " payload_digest string, original_id string, payload binary"
)

COMPRESSION_LEVEL = 4
# Records that start in the same byte range of this size in a file are read by the same task.
RANGE_READ_BYTES = 2**22

# The standard revisit profile for identical payloads, and our custom header for the page id.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
PAGE_ID_FIELD = "WARC-Page-ID"

_BLANK_LINE = b"\r\n\r\n"


def write_archives(
    pages: DataFrame,
    archive_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    file_bytes: int = 2**28,
) -> DataFrame:
    """Write a WARC record for each row of `pages` and return the captures (`CAPTURE_SCHEMA`).

    `pages` must have `page_id`, `url` and `html`; other columns are ignored. The payload is the
    UTF-8 encoded HTML, with null treated as empty. URLs are converted with `to_target_uri`, and
    `captured_at` defaults to now. No file is written for empty input.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the first page by id (nulls
    last) and then URL is written as a response, and the others as revisits. Duplicate input rows
    produce duplicate records.
    """
    spark = pages.sparkSession
    uri = as_uri(spark, archive_dir)
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    pages = pages.select(
        F.struct(
            F.isnull("page_id").alias("unnamed"),
            F.col("page_id").cast("bigint").alias("id"),
            to_target_uri(F.make_valid_utf8("url")).alias("url"),
        ).alias("page"),
        to_utf8_bytes("html").alias("payload"),
        F.unhex(F.sha2(to_utf8_bytes("html"), 256)).alias("content"),
    )
    originals = materialize(
        pages.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.min("page").alias("original"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    original = F.nullif("original", "page").alias("original")
    records = pages.join(originals, "content", "left").select(
        "page", "payload", original
    )
    return materialize(
        map_rows(
            records, lambda rows: _write(rows, uri, date, file_bytes), CAPTURE_SCHEMA
        )
    )


def read_records(captures: DataFrame, archive_dir: str) -> DataFrame:
    """Fetch the record (`RECORD_SCHEMA`) at each `file`, `offset` and `length` with a range read.

    A revisit has a null `payload` and references its response in `original_id`. A payload that does
    not match its digest fails the job.
    """
    uri = as_uri(captures.sparkSession, archive_dir)
    locations = captures.select("file", "offset", "length")
    partitioned = force_repartition(
        locations, "file", F.floor(F.col("offset") / RANGE_READ_BYTES)
    )
    sorted_locations = partitioned.sortWithinPartitions("file", "offset")
    return map_rows(sorted_locations, lambda rows: _read(rows, uri), RECORD_SCHEMA)


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Fill in `columns` of each revisit from its response, whose `page_id` is added as `refers_to`.

    These stay null if the response is not in `records`.
    """
    records = materialize(records)
    responses = materialize(
        records.filter(F.col("record_type") == "response")
        .groupBy(F.col("record_id").alias("original_id"))
        .agg(F.first(F.struct("page_id", *columns)).alias("response"))
    )
    filled_columns = {
        name: F.coalesce(name, F.col("response")[name]) for name in columns
    }
    return (
        records.join(responses, "original_id", "left")
        .withColumns(filled_columns | {"refers_to": F.col("response.page_id")})
        .drop("response")
    )


def parse_record(record: bytes) -> dict:
    """Parse one uncompressed WARC record into a dict of `RECORD_SCHEMA` fields."""
    header, _, body = record.partition(_BLANK_LINE)
    version, *lines = header.decode().split("\r\n")
    fields = {
        name.lower(): value.strip(" \t")
        for name, value in (line.split(":", 1) for line in lines)
    }
    length = int(fields.get("content-length", -1))
    if not version.startswith("WARC/") or body[length:] != _BLANK_LINE:
        raise ValueError(f"Not a whole WARC record: {record[:80]!r}")

    record_type = fields["warc-type"]
    page_id = fields.get(PAGE_ID_FIELD.lower())
    declared_digest = fields.get("warc-payload-digest", "").partition("sha1:")[2]
    payload = (
        body[:length].partition(_BLANK_LINE)[2] if record_type == "response" else None
    )
    digest = declared_digest if payload is None else _digest(payload)
    if declared_digest and digest != declared_digest:
        raise ValueError(
            f"The payload of {fields['warc-record-id']} does not match its digest."
        )
    return {
        "record_id": fields["warc-record-id"],
        "record_type": record_type,
        "page_id": int(page_id) if page_id else None,
        "url": fields.get("warc-target-uri"),
        "date": fields["warc-date"],
        "payload_digest": digest or None,
        "original_id": fields.get("warc-refers-to"),
        "payload": payload,
    }


def _write(
    rows: Iterator[dict], uri: str, date: str, file_bytes: int
) -> Iterator[dict]:
    """Write rows to WARC files, rolling over to a new file at `file_bytes`.

    A file's captures are yielded only after it is published.
    """
    for first_row in rows:
        writer, captures = BlobWriter(BlobStore(uri), ".warc.gz"), []
        for row in chain([first_row], rows):
            record, capture = _build_record(
                row["page"], row["payload"], row["original"], date
            )
            offset, length = writer.append(
                gzip.compress(record, COMPRESSION_LEVEL, mtime=0)
            )
            captures.append(capture | {"offset": offset, "length": length})
            if writer.size >= file_bytes:
                break
        file_name = writer.publish()
        yield from (capture | {"file": file_name} for capture in captures)


def _build_record(
    page: dict, payload: bytes, original: dict | None, date: str
) -> tuple[bytes, dict]:
    record_type = "revisit" if original else "response"
    digest = _digest(payload)
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if original else payload
    )
    fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": _make_record_id(page, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": page["url"],
        "WARC-Payload-Digest": f"sha1:{digest}",
        PAGE_ID_FIELD: page["id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields |= {
            "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _make_record_id(original, digest, date),
            "WARC-Refers-To-Target-URI": original["url"],
            "WARC-Refers-To-Date": date,
        }
    capture = {
        "url": page["url"],
        "date": date,
        "page_id": page["id"],
        "record_type": record_type,
        "payload_digest": digest,
    }
    return _format_headers("WARC/1.1", fields) + block + _BLANK_LINE, capture


def _read(locations: Iterable[dict], uri: str) -> Iterator[dict]:
    for file_name, file_locations in groupby(locations, itemgetter("file")):
        with BlobStore(uri).open(file_name) as archive:
            for location in file_locations:
                member = archive.read_at(location["length"], location["offset"])
                yield parse_record(gzip.decompress(member))


def _format_headers(start_line: str, fields: dict) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE


def _make_record_id(page: dict, digest: str, date: str) -> str:
    """Return a deterministic record id, so a revisit can derive its response's id in any task."""
    name = f"{page['id']} {page['url']} {digest} {date}"
    return f"<{UUID(bytes=hashlib.sha1(name.encode()).digest()[:16], version=5).urn}>"


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()
