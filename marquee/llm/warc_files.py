"""Write web pages as WARC 1.1 archives (ISO 28500) and read archives as one row per record.

Both paths use Spark's built-in file sources, so they work on any storage Spark supports, and a retried task
leaves no partial archive behind.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    format_string,
    lit,
    nullif,
    octet_length,
    regexp_extract,
    replace,
    sha1,
    sha2,
    struct,
    substring,
    url_encode,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from marquee.llm.texts import CHUNK_BYTES, to_utf8
from marquee.operators.joins import lookup_join
from marquee.scratch import materialize

MIN_REVISIT_BYTES = 100
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_ID_FIELD = "page-id"

RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "concurrent_to": pa.list_(pa.string()),
        "refers_to": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_head": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_sha256": pa.string(),
        "error": pa.string(),
    }
)

_BLANK_LINE = b"\r\n\r\n"
_MAGIC = b"WARC/"
# Record delimiter. It can also occur inside a payload, so only Content-Length determines where a record ends.
_RECORD_BOUNDARY = _BLANK_LINE + _MAGIC
_RECORD_OVERHEAD_BYTES = 1024
_HEADER_CONTINUATION = re.compile(r"\r\n[ \t]+")


def _record_id(role: str, capture_key: Column) -> Column:
    """Build a deterministic, name-based UUID so that rewriting a page produces the same IDs."""
    digest = sha1(concat(lit(role), capture_key))
    groups = (
        substring(digest, start, length)
        for start, length in ((1, 8), (9, 4), (14, 3), (18, 3), (21, 12))
    )
    return format_string("<urn:uuid:%s-%s-5%s-8%s-%s>", *groups)


def _record(headers: dict[str, Column], block: Column) -> Column:
    """Serialize a WARC record without its trailing blank lines, omitting null headers."""
    headers = {**headers, "Content-Length": octet_length(block).cast("string")}
    lines = (concat(lit(f"{name}: "), value) for name, value in headers.items())
    return concat_ws("\r\n", lit("WARC/1.1"), *lines, lit(""), block)


def _target_uri(url: Column) -> Column:
    for character in " \t\r\n":
        url = replace(url, lit(character), lit(f"%{ord(character):02X}"))
    return coalesce(nullif(url, lit("")), lit("about:blank"))


def _build_page_records(captured_at: datetime) -> Column:
    """Build an array of a page's request, response (or revisit) and metadata records."""
    capture_key = col("capture")
    url = col("url")
    payload = col("payload")
    is_revisit = col("original").isNotNull() & (col("original") != capture_key)
    common_headers = {
        "WARC-Date": lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": url,
    }

    def build_concurrent_record(role: str, content_type: str, block: Column) -> Column:
        id_headers = {
            "WARC-Type": lit(role),
            "WARC-Record-ID": _record_id(role, capture_key),
        }
        extra_headers = {
            "WARC-Concurrent-To": col("record_id"),
            "Content-Type": lit(content_type),
        }
        return _record({**id_headers, **common_headers, **extra_headers}, block)

    host, path = (
        regexp_extract(url, "^[^/]*//(?:[^/?#]*@)?([^/?#]*)/?([^#]*)", group)
        for group in (1, 2)
    )
    request = concat(
        lit("GET /"), path, lit(" HTTP/1.1\r\nHost: "), host, lit("\r\n\r\n")
    )
    response = concat(
        lit(
            "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
        ),
        octet_length(payload).cast("string"),
        lit("\r\n\r\n"),
        when(is_revisit, "").otherwise(payload),
    )
    headers = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": col("record_id"),
        **common_headers,
        "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, _record_id("capture", col("original"))),
        "Content-Type": lit("application/http;msgtype=response"),
    }
    page_id = concat(
        lit(f"{PAGE_ID_FIELD}: "), url_encode(col("id").cast("string")), lit("\r\n")
    )
    return array(
        build_concurrent_record("request", "application/http;msgtype=request", request),
        _record(headers, response),
        build_concurrent_record(
            "metadata", "application/warc-fields", coalesce(page_id, lit(""))
        ),
    )


def write_archives(
    pages: DataFrame,
    path: str,
    captured_at: datetime,
    *,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> None:
    """Write `pages` (`page_id`, `url`, `html`) to a new directory as one gzipped archive per task.

    Each page produces a request, a response and a metadata record containing its ID. Identical payloads of at least
    `min_revisit_bytes` are deduplicated: the page with the smallest ID (nulls first) gets the response, and the
    others get a revisit record that refers to it. A null `html` is written as an empty payload and a null `url` as
    `about:blank`. Rows that match on all three columns share record IDs, so they are read back as one capture.
    """
    captures = pages.select(
        col("page_id").alias("id"),
        _target_uri(col("url")).alias("url"),
        coalesce("html", lit("")).alias("payload"),
        sha2(to_utf8("html"), 256).alias("digest"),
    ).withColumn(
        "capture", sha1(concat_ws(" ", "digest", "url", col("id").cast("string")))
    )
    originals = (
        captures.where(octet_length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.min(struct("id", "capture"))["capture"].alias("original"),
            count("*").alias("copies"),
        )
        .where("copies > 1")
    )
    with_originals = lookup_join(
        captures, materialize(originals.drop("copies"), "warc-originals"), ["digest"]
    )
    with_record_ids = with_originals.withColumn(
        "record_id", _record_id("capture", col("capture"))
    )
    records = with_record_ids.select(explode(_build_page_records(captured_at)))
    writer = records.write.option("zlib.compress.level", "BEST_SPEED")
    writer.text(path, compression="gzip", lineSep=_BLANK_LINE.decode())


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    """Parse `Name: value` lines into a dict keyed by lowercase name, joining repeated headers with commas."""
    headers: dict[str, str] = {}
    for line in _HEADER_CONTINUATION.sub(
        " ", raw_headers.decode(errors="replace")
    ).split("\r\n"):
        name, colon, value = line.partition(":")
        if colon:
            name, value = name.strip().lower(), value.strip()
            headers[name] = f"{headers[name]}, {value}" if name in headers else value
    return headers


def _parse_record(headers: dict[str, str], block: bytes) -> dict:
    record = {
        "record_id": headers.pop("warc-record-id"),
        "record_type": headers.pop("warc-type").lower(),
        "concurrent_to": headers.pop("warc-concurrent-to", "")
        .replace(", ", " ")
        .split(),
        "refers_to": headers.pop("warc-refers-to", None),
        "headers": headers,
    }
    content_type = headers.get("content-type", "").lower()
    if content_type.startswith("application/http"):
        head, _, payload = block.partition(_BLANK_LINE)
        return {
            **record,
            "http_head": head.decode(errors="replace"),
            "payload": payload,
        }
    fields = (
        _parse_headers(block)
        if content_type.startswith("application/warc-fields")
        else None
    )
    return {**record, "fields": fields, "payload": block}


def _iter_records(chunks: Iterable[bytes]) -> Iterator[dict]:
    """Yield the records of one archive split on `_RECORD_BOUNDARY`, resuming at the next segment after a bad record.

    Chunks may still contain boundaries, because Spark's text reader misses some that straddle the end of its buffer.
    """
    raw_segments = (
        segment for chunk in chunks for segment in chunk.split(_RECORD_BOUNDARY)
    )
    segments = (
        _MAGIC + segment if index else segment
        for index, segment in enumerate(raw_segments)
    )
    pushback: list[bytes] = []

    def next_segment() -> bytes | None:
        return pushback.pop() if pushback else next(segments, None)

    for segment in iter(next_segment, None):
        head, _, first_part = segment.lstrip(b"\r\n").partition(_BLANK_LINE)
        headers = _parse_headers(head)
        length_match = re.fullmatch("[0-9]{1,18}", headers.get("content-length", ""))
        if not (
            head.startswith(_MAGIC)
            and length_match
            and {"warc-record-id", "warc-type"} <= headers.keys()
        ):
            yield {"error": "bad_header", "payload": segment}
            continue
        content_length = int(length_match[0])
        parts = [first_part]
        bytes_read = len(first_part)
        while bytes_read < content_length and (next_part := next_segment()) is not None:
            parts.append(next_part)
            bytes_read += len(_BLANK_LINE) + len(next_part)
        block = _BLANK_LINE.join(parts)
        if bytes_read < content_length or block[content_length:].strip(b"\r\n"):
            pushback += reversed(parts[1:])
            yield {
                "error": "bad_length",
                "record_id": headers["warc-record-id"],
                "payload": segment,
            }
        else:
            yield _parse_record(headers, block[:content_length])


def _parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunks = (
        pair
        for batch in batches
        for pair in zip(batch["archive"].to_pylist(), batch["piece"])
    )
    records, buffered_bytes = [], 0
    for archive, archive_chunks in groupby(chunks, itemgetter(0)):
        for record in _iter_records(chunk.as_py() for _, chunk in archive_chunks):
            payload = record["payload"]
            payload_stats = {
                "payload_bytes": len(payload),
                "payload_sha256": hashlib.sha256(payload).hexdigest(),
            }
            records.append({"archive": archive, **record, **payload_stats})
            buffered_bytes += len(payload) + _RECORD_OVERHEAD_BYTES
            if buffered_bytes >= CHUNK_BYTES:
                yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)
                records, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read all records from the `*.gz` and `*.warc` files in a directory, using `RECORD_SCHEMA`.

    Each file is read by a single task. Gzipped files (compressed per file or per record) are streamed and can be
    any size; uncompressed files are loaded into memory. HTTP blocks are split into `http_head` and `payload`, and
    `application/warc-fields` blocks are also parsed into `fields`. A corrupt record does not affect other records:
    it is returned as a row with `error` set to `bad_header` or `bad_length` and its raw bytes in `payload`.
    """
    gzipped = spark.read.text(
        path, lineSep=_RECORD_BOUNDARY.decode(), pathGlobFilter="*.gz"
    ).select(
        col("_metadata.file_path").alias("archive"),
        col("value").cast("binary").alias("piece"),
    )
    uncompressed = spark.read.load(path, "binaryFile", pathGlobFilter="*.warc")
    chunks = gzipped.unionByName(
        uncompressed.selectExpr("path AS archive", "content AS piece")
    )
    return chunks.mapInArrow(_parse_archives, from_arrow_schema(RECORD_SCHEMA))
