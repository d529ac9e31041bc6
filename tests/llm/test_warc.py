"""Test lossless WARC round trips and capture index lookups. All pages are synthetic."""

from __future__ import annotations

import gzip
import re
from base64 import b32encode
from datetime import datetime, timezone
from hashlib import sha1

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import capture_index, jobs, urls, warc
from tallyhouse.llm.blobs import BlobWriter, BlobStore
from tests.llm.corpora import LONG_TEXT, with_conflicting_columns
from tests.support import assert_same_rows, create_df, query_duckdb, rows_of

PAGES_SCHEMA = "page_id BIGINT, url STRING, html STRING"
NOON = datetime(2025, 1, 2, 12, tzinfo=timezone.utc)

SITE_URLS = [
    "http://example.org/",
    "https://www.example.org/docs/a",
    "http://example.org/docs/b",
    "http://example.org:8080/",
    "http://blog.example.org/",
    "http://example-shop.org/",
    *(f"http://other.test/{i}" for i in range(50)),
    *["http://hot.test/"] * 40,
]


def digest(html):
    return b32encode(sha1((html or "").encode()).digest()).decode()


@pytest.fixture(scope="module")
def site(spark, tmp_path_factory):
    """Write a small crawl spanning many archive files and index blocks, and return its directory."""
    crawl_dir = tmp_path_factory.mktemp("crawl") / "with space"
    pages_df = create_df(
        spark,
        PAGES_SCHEMA,
        [(page_id, url, f"<p>{page_id}") for page_id, url in enumerate(SITE_URLS)],
    )
    captures_df = warc.write_archives(
        pages_df, f"{crawl_dir}/archives", NOON, file_bytes=2000
    )
    capture_index.build_index(captures_df, f"{crawl_dir}/index", block_lines=4)
    return crawl_dir


def test_url_sort_keys(spark):
    expected_keys = {
        "HTTPS://user:pw@WWW.Blog.Example.org:443/A/b?z=1&a=2#top": "org,example,blog)/a/b?a=2&z=1",
        "example.org.": "org,example)/",
        "http://example.org:8080?x": "org,example:8080)/?x",
        "http://192.0.2.1/a b\r\n": "192.0.2.1)/a%20b%0d%0a",
        "http://[2001:db8::1]:80/": "[2001:db8::1])/",
        None: "about:blank)/",
    }
    sort_key = urls.sort_key(urls.to_target_uri(F.col("url")))
    assert rows_of(
        create_df(spark, "url STRING", zip(expected_keys)).select(sort_key)
    ) == list(zip(expected_keys.values()))


def test_archives_conform_to_warc_format(spark, tmp_path):
    pages_df = create_df(
        spark, PAGES_SCHEMA, [(1, "http://a.test/", "é"), (2, "http://b.test/", "é")]
    )
    warc.write_archives(pages_df.coalesce(1), str(tmp_path), NOON)
    [archive] = tmp_path.iterdir()
    content = gzip.decompress(archive.read_bytes())

    records = {}
    while content:
        header, _, content = content.partition(b"\r\n\r\n")
        fields = dict(re.findall(r"\r\n([\w-]+): ([^\r]*)", header.decode()))
        length = int(fields["Content-Length"])
        assert (
            header.startswith(b"WARC/1.1\r\n")
            and content[length : length + 4] == b"\r\n\r\n"
        )
        records[fields["WARC-Type"]], content = (fields, content[:length]), content[
            length + 4 :
        ]
    (response, body), (revisit, headers_only) = records["response"], records["revisit"]
    assert body == headers_only + "é".encode() and body.startswith(
        b"HTTP/1.1 200 OK\r\n"
    )
    assert response["WARC-Date"] == "2025-01-02T12:00:00Z"
    assert response["WARC-Payload-Digest"] == revisit["WARC-Payload-Digest"] == f"sha1:{
        digest('é')
    }"
    assert (
        revisit["WARC-Refers-To"]
        == response["WARC-Record-ID"]
        != revisit["WARC-Record-ID"]
    )


@pytest.mark.parametrize(
    ("url", "match", "expected"),
    [
        ("EXAMPLE.org/docs/a#part", "exact", [1]),
        ("http://example.org/docs", "exact", []),
        ("http://example.org/docs/", "prefix", [1, 2]),
        ("example.org", "host", [0, 1, 2, 3]),
        ("example.org", "domain", [0, 1, 2, 3, 4]),
        ("http://hot.test", "exact", range(56, 96)),
    ],
)
def test_index_lookup_returns_matching_records(spark, site, url, match, expected):
    queries_df = create_df(
        spark, "url STRING", zip([url, url, "http://a.aaa/", "http://z.zzz/"])
    )
    records_df = warc.read_records(
        capture_index.lookup_captures(queries_df, f"{site}/index", match),
        f"{site}/archives",
    )
    assert_same_rows(
        rows_of(records_df.select("page_id", "url", "payload")),
        [
            (page_id, SITE_URLS[page_id], f"<p>{page_id}".encode())
            for page_id in expected
        ],
    )


def test_sparse_index_limits_lookup_to_few_blocks(site):
    [idx_path], [cdx_path] = (
        list(site.glob(f"index/*.{extension}")) for extension in ("idx", "cdx.gz")
    )
    keys = [entry.split(b"\t")[0] for entry in idx_path.read_bytes().splitlines()]
    lines = gzip.decompress(cdx_path.read_bytes()).splitlines()
    assert lines == sorted(lines) and (len(lines), len(keys)) == (96, 24)
    assert len(capture_index.find_partitions_for_prefix(b"test,other)/17 ", keys)) <= 2


def expected_warc_records(pages):
    min_id_by_payload = {}
    for page_id, _, html in sorted(pages, key=lambda page: (page[0] is None, page[0])):
        min_id_by_payload.setdefault(html or "", page_id)
    for page_id, _, html in pages:
        original_id = min_id_by_payload[html or ""]
        record_fields = (
            ("response", None) if page_id == original_id else ("revisit", original_id)
        )
        yield page_id, len((html or "").encode()), digest(html), *record_fields


def test_edge_case_pages_round_trip(spark, tmp_path):
    pages = [
        (5, None, None),
        (-(2**63), "", ""),
        (3, "http://a.test/\r\nWARC-Type: forged", "\r\n\r\nWARC/1.1\r\n\r\n"),
        *[(4, "http://ü.test/\x85 😀", LONG_TEXT)] * 2,
        (9, "not a url", LONG_TEXT),
        (None, "http://a.test/" + "x" * 50_000, LONG_TEXT),
        (None, None, "only here"),
    ]
    with_conflicting_columns(create_df(spark, PAGES_SCHEMA, pages)).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    assert_same_rows(
        rows_of(jobs.archived_pages(spark, str(tmp_path)).drop("url")),
        expected_warc_records(pages),
    )


def test_sample_data_round_trips_with_multiple_index_shards(
    spark, sample_dir, settings, tmp_path
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    result = jobs.archived_pages(spark, sample_dir, str(tmp_path)).drop("url")
    assert_same_rows(
        rows_of(result), expected_warc_records(query_duckdb(sample_dir, "FROM pages"))
    )
    assert len(list(tmp_path.glob("index/*.idx"))) > 1


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages_df = create_df(
        spark,
        PAGES_SCHEMA,
        [(page_id, "u", html) for page_id, html in enumerate(["ab", "ab", "éa", "éa"])],
    )
    captures_df = warc.write_archives(pages_df, str(tmp_path), min_revisit_bytes=3)
    assert rows_of(captures_df.filter("record_type = 'revisit'").select("page_id")) == [
        (3,)
    ]


def test_rejects_corrupt_record(site):
    record = gzip.decompress(next(site.glob("archives/*")).read_bytes()).split(
        b"WARC/1.1"
    )[1]
    assert warc.parse_record(b"WARC/1.1" + record)["payload"].startswith(b"<p>")
    # Deliberately corrupt the synthetic record by altering its payload or truncating it.
    for corrupt_record in (record.replace(b"<p>", b"<b>"), record[:-5]):
        with pytest.raises(ValueError):
            warc.parse_record(b"WARC/1.1" + corrupt_record)


def test_failed_and_retried_tasks_leave_one_visible_file(tmp_path):
    failed_writer, *successful_writers = (
        BlobWriter(BlobStore(tmp_path.as_uri()), ".bin") for _ in range(3)
    )
    failed_writer.append(b"half")
    for writer in successful_writers:
        assert (writer.append(b"half"), writer.append(b" and half")) == ((0, 4), (4, 9))
    [filename] = {writer.publish() for writer in successful_writers}
    assert [path.name for path in tmp_path.glob("[!.]*")] == [filename]
