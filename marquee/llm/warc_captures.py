"""Assemble WARC records into one nested row per capture.

A fetch produces a response or revisit record (the capture) plus companion request and metadata records, linked
only by `WARC-Concurrent-To`. Crawlers differ in which record references which, and the records may be in
different files, so they are joined on these IDs in both directions, without relying on record order.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    collect_list,
    explode,
    regexp_extract,
    struct,
    when,
)

from marquee.operators.joins import lookup_join
from marquee.scratch import materialize

CAPTURE_TYPES = ("response", "revisit", "resource")
COMPANION_TYPES = ("request", "metadata")


def _filter_by_record_type(
    records: DataFrame, record_types: tuple[str, ...]
) -> DataFrame:
    return records.filter(col("record_type").isin(*record_types))


def _link_companion_records(records: DataFrame) -> DataFrame:
    """Map each companion `record_id` to its `capture_id`, using direct links or, failing that, another companion."""
    references = records.select("record_id", explode("concurrent_to").alias("partner"))
    links = references.unionByName(
        references.selectExpr("partner AS record_id", "record_id AS partner")
    )
    captures = _filter_by_record_type(records, CAPTURE_TYPES).select("record_id")
    links = lookup_join(links, captures, ["record_id"], "left_anti")
    capture_lookup = captures.distinct().selectExpr(
        "record_id AS partner", "record_id AS capture_id"
    )
    links = materialize(lookup_join(links, capture_lookup, ["partner"]), "warc-ties")

    direct_links = links.filter("capture_id IS NOT NULL").drop("partner")
    unresolved = lookup_join(
        links.filter("capture_id IS NULL").drop("capture_id"),
        direct_links,
        ["record_id"],
        "left_anti",
    )
    second_hop = direct_links.groupBy(col("record_id").alias("partner")).agg(
        F.min("capture_id").alias("capture_id")
    )
    return direct_links.unionByName(
        lookup_join(unresolved, second_hop, ["partner"], "inner").drop("partner")
    )


def assemble_captures(records: DataFrame) -> DataFrame:
    """Return one row per response, revisit or resource in `records`, the output of `read_records`.

    Each row has the capture's `record_id`, `record_type`, `url`, `captured_at`, `refers_to`, `headers`,
    `http_status`, `http_head` and `payload`, plus `requests` and `metadata` arrays sorted by record ID (empty if
    there are none). Records are deduplicated by ID, and corrupt records are skipped. A companion linked to several
    captures appears in each; use `find_orphan_records` to list those linked to none.
    `records` is read several times, so materialize it first.
    """
    companions = lookup_join(
        _link_companion_records(records),
        _filter_by_record_type(records, COMPANION_TYPES),
        ["record_id"],
        "inner",
    )
    companion_struct = struct("record_id", "headers", "http_head", "fields", "payload")
    companions_by_capture = (
        companions.dropDuplicates(["capture_id", "record_id"])
        .groupBy(col("capture_id").alias("record_id"))
        .agg(
            *(
                collect_list(when(col("record_type") == kind, companion_struct)).alias(
                    kind
                )
                for kind in COMPANION_TYPES
            )
        )
    )
    requests, metadata = (
        array_sort(
            coalesce(kind, array()),
            lambda a, b: when(a.record_id < b.record_id, -1).otherwise(1),
        )
        for kind in COMPANION_TYPES
    )
    captures = _filter_by_record_type(records, CAPTURE_TYPES).dropDuplicates(
        ["record_id"]
    )
    headers = col("headers")
    return captures.join(companions_by_capture, "record_id", "left").select(
        "record_id",
        "record_type",
        headers["warc-target-uri"].alias("url"),
        headers["warc-date"].try_cast("timestamp_ntz").alias("captured_at"),
        "refers_to",
        "headers",
        regexp_extract("http_head", r"^HTTP/\S+ (\d{3})", 1)
        .try_cast("int")
        .alias("http_status"),
        "http_head",
        "payload",
        "payload_bytes",
        "payload_sha256",
        requests.alias("requests"),
        metadata.alias("metadata"),
    )


def find_orphan_records(records: DataFrame) -> DataFrame:
    """Return the request and metadata records that are not linked to any capture."""
    return lookup_join(
        _filter_by_record_type(records, COMPANION_TYPES),
        _link_companion_records(records),
        ["record_id"],
        "left_anti",
    )


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Fill each revisit's payload from the capture it refers to, adding that capture's metadata as `original_metadata`.

    `payload`, `payload_bytes` and `payload_sha256` become null for a revisit whose original is missing.
    """
    payload_columns = ("payload", "payload_bytes", "payload_sha256")
    is_revisit = col("record_type") == "revisit"
    originals = captures.filter(~is_revisit).select(
        col("record_id").alias("refers_to"),
        *(
            col(name).alias(f"original_{name}")
            for name in (*payload_columns, "metadata")
        ),
    )
    resolved = lookup_join(
        captures.filter(is_revisit).drop(*payload_columns), originals, ["refers_to"]
    )
    resolved = resolved.withColumnsRenamed(
        {f"original_{name}": name for name in payload_columns}
    )
    return captures.filter(~is_revisit).unionByName(resolved, allowMissingColumns=True)
