"""Streaming jobs for the trending feed: ingestion, health monitoring and enrichment."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, sha2, unhex, zeroifnull
from pyspark.sql.streaming import DataStreamWriter

from marquee.functions.dates import ntz_to_date, hour_start
from marquee.ingest.feed import (
    CHART_PAGES,
    Feed,
    assemble_pulls,
    explode_pull_records,
    build_raw_trending_rows,
)
from marquee.operators.joins import lookup_join, tiled_join
from marquee.operators.latest import latest_per_key
from marquee.schemas import (
    DETAILS_LOG,
    FEED_PAGES,
    FEED_POSITION,
    RAW_TRENDING,
    TRENDING_LOG,
    TableSpec,
    ingest_partitioned_spec,
)
from marquee.scratch import materialize
from marquee.sources.tables import TableFolder
from marquee.streaming.runtime import (
    STREAM_INDEX_COLUMN,
    BatchLog,
    build_checkpointed_writer,
    union_streams,
    split_streams,
)

TRENDING_INPUT = TRENDING_LOG.only(
    "ingested_at", "media_type", "tmdb_id", "title", "popularity", "raw_json"
)
DETAILS_INPUT = DETAILS_LOG.without("source", "budget", "genres", "networks")

FEED_HEALTH = TableSpec(
    "feed_health",
    {
        "hour_start": "timestamp_ntz",
        "sightings": "bigint",
        "no_id": "bigint",
        "no_title": "bigint",
        "no_popularity": "bigint",
        "max_popularity": "double",
        "ingest_date": "date",
    },
    ("hour_start",),
    "ingest_date",
)
ENRICHED_SIGHTINGS = TableSpec(
    "enriched_sightings",
    {
        "ingested_at": "timestamp_ntz",
        "media_type": "string",
        "tmdb_id": "bigint",
        "title": "string",
        "popularity": "double",
        "imdb_id": "string",
        "runtime": "int",
        "revenue": "bigint",
        "ingest_date": "date",
    },
    date_column="ingest_date",
)


def load_trending(
    tables: TableFolder, pages: DataFrame, feed: Feed = Feed()
) -> DataStreamWriter:
    """Append each pull's records to the raw trending table once its required pages have arrived.

    Pages are logged on arrival, and each batch assembles only the pulls for which it contains a page.
    """
    table = tables.dated(RAW_TRENDING)
    page_log = BatchLog.of(
        tables, ingest_partitioned_spec("chart_pages", FEED_PAGES.columns)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        deduplicated = latest_per_key(batch_df, ["pull_id", "page_no"], ["pulled_at"])
        days = page_log.record(
            deduplicated.withColumn("ingest_date", ntz_to_date("pulled_at")), batch_id
        )
        batch_pull_ids = (
            page_log.brought_by(batch_id, days).select("pull_id").distinct()
        )
        logged_pages, existing_records = (
            source.read(days).join(batch_pull_ids, "pull_id", "left_semi")
            for source in (page_log, table)
        )
        # The anti-join keeps the append idempotent for late pages and retried batches, even after a partial commit.
        new_records = explode_pull_records(assemble_pulls(logged_pages, feed)).join(
            existing_records, list(FEED_POSITION), "left_anti"
        )
        table.append(build_raw_trending_rows(new_records))

    chart_pages = pages.filter(feed.selects() & col("page_no").between(1, CHART_PAGES))
    return build_checkpointed_writer(
        chart_pages, tables, RAW_TRENDING.name
    ).foreachBatch(process_batch)


def _build_hashed_log(
    tables: TableFolder, name: str, columns: dict[str, str]
) -> BatchLog:
    """Build a batch log for raw rows that stores a hash in place of `raw_json`."""
    spec = ingest_partitioned_spec(name, {**columns, "digest": "binary"})
    return BatchLog.of(tables, spec.without("raw_json"))


def _hash_and_deduplicate(raw_df: DataFrame) -> DataFrame:
    """Replace `raw_json` with its hash and deduplicate. Duplicates are combined map-side, however many there are."""
    derived_columns = {
        "digest": unhex(sha2("raw_json", 256)),
        "ingest_date": ntz_to_date("ingested_at"),
    }
    return raw_df.withColumns(derived_columns).drop("raw_json").distinct()


def _deduplicate_across_batches(log_df: DataFrame) -> DataFrame:
    """Deduplicate logged rows, keeping the earliest `batch_id` for each."""
    return log_df.groupBy(*log_df.drop("batch_id").columns).agg(
        F.min("batch_id").alias("batch_id")
    )


def compute_hourly_health(sightings: DataFrame) -> DataFrame:
    """Compute hourly counts of sightings and of missing IDs, titles and popularity, plus the maximum popularity."""
    return sightings.groupBy(
        "ingest_date", hour_start("ingested_at").alias("hour_start")
    ).agg(
        count("*").alias("sightings"),
        count_if(zeroifnull("tmdb_id") == 0).alias("no_id"),
        count_if(isnull("title")).alias("no_title"),
        count_if(isnull("popularity")).alias("no_popularity"),
        F.max("popularity").alias("max_popularity"),
    )


def watch_health(tables: TableFolder, trending: DataFrame) -> DataStreamWriter:
    """Maintain the hourly feed health table. Duplicates count once, and late rows count in their event-time hour."""
    sighting_log = _build_hashed_log(tables, "health_sightings", TRENDING_INPUT.columns)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        days = sighting_log.record(_hash_and_deduplicate(batch_df), batch_id)
        tables.dated(FEED_HEALTH).replace(
            compute_hourly_health(_deduplicate_across_batches(sighting_log.read(days))),
            days,
        )

    return build_checkpointed_writer(trending, tables, FEED_HEALTH.name).foreachBatch(
        process_batch
    )


def join_new_pairs(log_df: DataFrame, batch_id: int) -> DataFrame:
    """Join logged sightings to details, computing only the pairs whose later side first arrived in `batch_id`."""
    join_keys = ["tmdb_id", "media_type", "ingested_at", "ingest_date"]
    is_new = col("batch_id") == batch_id
    affected_rows = lookup_join(
        log_df,
        log_df.filter(is_new).select(*join_keys).distinct(),
        join_keys,
        "left_semi",
    )
    sightings, detail_rows = split_streams(
        materialize(_deduplicate_across_batches(affected_rows), "touched-rows"), 2
    )

    def join_details(left: DataFrame, right: DataFrame) -> DataFrame:
        details = right.select(*join_keys, "imdb_id", "runtime", "revenue")
        return tiled_join(
            left.select(*join_keys, "title", "popularity"), details, join_keys
        )

    return join_details(sightings.filter(is_new), detail_rows).unionByName(
        join_details(sightings.filter(~is_new), detail_rows.filter(is_new))
    )


def enrich_sightings(
    tables: TableFolder, trending: DataFrame, details: DataFrame
) -> DataStreamWriter:
    """Join each sighting to the details from the same ingestion run, appending the result once both have arrived."""
    input_log = _build_hashed_log(
        tables,
        "enrichment_rows",
        {**TRENDING_INPUT.columns, **DETAILS_INPUT.columns, STREAM_INDEX_COLUMN: "int"},
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        days = input_log.record(_hash_and_deduplicate(batch_df), batch_id)
        BatchLog.of(tables, ENRICHED_SIGHTINGS).record(
            join_new_pairs(input_log.read(days), batch_id), batch_id
        )

    joinable = union_streams(trending, details).dropna(subset=["tmdb_id", "media_type"])
    return build_checkpointed_writer(
        joinable, tables, ENRICHED_SIGHTINGS.name
    ).foreachBatch(process_batch)


def read_enriched(tables: TableFolder) -> DataFrame:
    """Read the rows written so far by `enrich_sightings`."""
    return (
        BatchLog.of(tables, ENRICHED_SIGHTINGS).read().drop("ingest_date", "batch_id")
    )
