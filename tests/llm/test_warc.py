"""Tests for WARC archives. All records in this module, valid and malformed, are synthetic."""

import gzip
from datetime import UTC, datetime

from marquee.llm import queries, sql
from marquee.llm.warc_captures import (
    assemble_captures,
    resolve_revisits,
    find_orphan_records,
)
from marquee.llm.warc_files import read_records, write_archives
from marquee.scratch import materialize
from tests.llm.corpus import add_conflicting_columns
from tests.support import assert_matches_sql, values

PAGES_SCHEMA = "page_id bigint, url string, html string"
CRAWL_TIMESTAMP = datetime(2024, 1, 15, 12, tzinfo=UTC)


def record(record_type, record_id, block=b"", *extra_headers, length=None):
    headers = [
        f"WARC-Type: {record_type}",
        f"warc-record-id: <{record_id}>",
        *extra_headers,
    ]
    header_text = "\r\n".join(
        [
            "WARC/1.0",
            *headers,
            f"Content-Length: {len(block) if length is None else length}",
        ]
    )
    return header_text.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def tie(record_id):
    return f"WARC-Concurrent-To: <{record_id}>"


def make_edge_case_pages():
    duplicate_html = "<p>é</p>" * 12
    return [
        *(
            (page_id, f"http://example.com/{page_id}", duplicate_html)
            for page_id in range(500, 9, -1)
        ),
        (1, None, None),
        (2, "", ""),
        (3, "http://example.com/a b\r\nWARC-Type: revisit", "x" * 99),
        (4, "no url", "x" * 99),
        (
            5,
            "http://example.com/",
            "\r\n\r\n" + record("response", "inner", b"payload").decode() * 2 + "\r",
        ),
        (6, "http://example.com/", "long\0" * 1_000_000),
    ]


def test_archived_pages_match_reference_sql(spark, sample_dir, tmp_path):
    assert_matches_sql(
        queries.archived_pages(spark, sample_dir), sql.ARCHIVED_PAGES, sample_dir
    )
    for name, rows in {"odd": make_edge_case_pages(), "empty": []}.items():
        pages_df = add_conflicting_columns(
            spark.createDataFrame(rows, PAGES_SCHEMA)
        ).selectExpr("*", "1 AS digest", "2 AS payload")
        pages_df.write.parquet(f"{tmp_path}/{name}/pages.parquet")
        assert_matches_sql(
            queries.archived_pages(spark, f"{tmp_path}/{name}"),
            sql.ARCHIVED_PAGES,
            tmp_path / name,
        )


def test_archives_are_well_formed_and_revisits_resolve_to_original_payload(
    spark, tmp_path
):
    html = "<p>é</p>" * 12
    archive_dir = tmp_path / "archives"
    pages = [
        (None, "http://a.example/", html),
        *[(1, "http://b.example/x?y#z", html)] * 2,
    ]
    write_archives(
        spark.createDataFrame(pages, PAGES_SCHEMA).coalesce(1),
        str(archive_dir),
        CRAWL_TIMESTAMP,
    )
    remaining = b"".join(
        gzip.decompress(path.read_bytes()) for path in archive_dir.glob("part-*.gz")
    )
    record_types = []
    while remaining:
        header_bytes, _, remaining = remaining.partition(b"\r\n\r\n")
        version, *lines = header_bytes.decode().split("\r\n")
        headers = dict(line.split(": ", 1) for line in lines)
        remaining = remaining[int(headers["Content-Length"]) :]
        assert version == "WARC/1.1" and remaining.startswith(b"\r\n\r\n")
        remaining = remaining[4:]
        record_types = [*record_types, headers["WARC-Type"]]
    assert sorted(record_types) == ["metadata"] * 3 + ["request"] * 3 + [
        "response",
        "revisit",
        "revisit",
    ]

    records_df = materialize(read_records(spark, str(archive_dir)), "records")
    original, revisit = (
        resolve_revisits(assemble_captures(records_df)).orderBy("url").collect()
    )
    assert (revisit.record_type, revisit.refers_to, revisit.payload) == (
        "revisit",
        original.record_id,
        html.encode(),
    )
    assert (revisit.captured_at, revisit.http_status) == (
        CRAWL_TIMESTAMP.replace(tzinfo=None),
        200,
    )
    assert [request.http_head for request in revisit.requests] == [
        "GET /x?y HTTP/1.1\r\nHost: b.example"
    ]
    assert [entry.fields for entry in original.metadata + revisit.metadata] == [
        {},
        {"page-id": "1"},
    ]


def test_links_concurrent_records_in_both_directions_and_across_files(spark, tmp_path):
    binary_payload = bytes(range(256)) + b"\r\n"
    uncompressed_records = [
        record("metadata", "m2", b"", tie("q2")),
        record("response", "r1", binary_payload),
        record("request", "lost", b"", tie("absent")),
        record("request", "q2"),
        record("warcinfo", "info"),
    ]
    gzip_records = [
        record("request", "q1", b"", tie("r1")),
        record("response", "r2", b"", tie("q2")),
        record("metadata", "m1", b"", tie("r1"), tie("r2")),
        record("resource", "r3"),
        record("response", "r1", binary_payload),
    ]
    (tmp_path / "one.warc").write_bytes(b"".join(uncompressed_records))
    (tmp_path / "two.warc.gz").write_bytes(b"".join(map(gzip.compress, gzip_records)))
    records_df = materialize(read_records(spark, str(tmp_path)), "records")
    assert values(records_df.filter("record_id = '<r1>'"), "payload") == [
        binary_payload,
        binary_payload,
    ]
    assert values(
        assemble_captures(records_df),
        "record_id",
        "requests.record_id",
        "metadata.record_id",
    ) == [
        ("<r1>", ["<q1>"], ["<m1>"]),
        ("<r2>", ["<q2>"], ["<m1>", "<m2>"]),
        ("<r3>", [], []),
    ]
    assert values(find_orphan_records(records_df), "record_id") == ["<lost>"]


def test_malformed_records_do_not_affect_valid_records(spark, tmp_path):
    raw_records = [
        b"not a record\r\n\r\n",
        record("response", "too-long", b"abc", length=150),
        record("response", "a", b"abc"),
        record("response", "too-short", b"abc", length=1),
        record("response", "b", b"abc"),
        record("response", "cut-off", b"abcdef")[:-7],
    ]
    (tmp_path / "damaged.warc.gz").write_bytes(gzip.compress(b"".join(raw_records)))
    assert values(read_records(spark, str(tmp_path)), "record_id", "error") == [
        (None, "bad_header"),
        ("<a>", None),
        ("<b>", None),
        ("<cut-off>", "bad_length"),
        ("<too-long>", "bad_length"),
        ("<too-short>", "bad_length"),
    ]


def test_reads_all_records_when_delimiter_spans_read_buffers(
    spark, tmp_path, configure
):
    configure({"io.file.buffer.size": "256"})
    raw_records = [
        record("metadata", index, b"x" * (index % 97) + b"\r\n")
        for index in range(3_000)
    ]
    (tmp_path / "many.warc.gz").write_bytes(gzip.compress(b"".join(raw_records)))
    assert values(read_records(spark, str(tmp_path)), "error") == [None] * len(
        raw_records
    )
