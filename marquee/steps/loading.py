"""Ingestion steps that load landing files into the raw tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from marquee import schemas
from marquee.concurrency import map_concurrently
from marquee.functions.dates import ntz_to_date
from marquee.ingest import details, dumps, feed, lineage
from marquee.plans.daily import load_landed
from marquee.schemas import TableSpec
from marquee.sources.datasets import read_dataset
from marquee.sources.replay import replay_landing
from marquee.sources.tables import TableFolder, Written

TRENDING_RECORD_KEY = ("ingested_at", "tmdb_id")


def _read_landed_source(
    spark: SparkSession, data_dir: str, source: TableSpec
) -> DataFrame:
    return replay_landing(spark, data_dir, [source]).read(source)


def _parse_valid_lines(lines: DataFrame, dump_spec: dumps.DumpSpec) -> DataFrame:
    return dumps.get_valid_lines(dumps.parse_lines(lines, dump_spec), dump_spec)


def scan_basics_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read films and series from the gzipped catalog TSV files."""
    return dumps.films_and_series(
        _parse_valid_lines(
            _read_landed_source(spark, data_dir, schemas.BASICS_DUMP), dumps.BASICS
        )
    )


def scan_ratings_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid lines of the gzipped ratings TSV files into typed columns."""
    return _parse_valid_lines(
        _read_landed_source(spark, data_dir, schemas.RATINGS_DUMP), dumps.RATINGS
    )


def scan_trending_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the title ID at each position of each pull from the landed JSON pages."""
    records = feed.explode_pull_records(
        feed.assemble_pulls(_read_landed_source(spark, data_dir, schemas.FEED_PAGES))
    )
    return feed.normalize_trending(records).select(
        "pull_id", "record_no", "pulled_at", "tmdb_id"
    )


def filter_title_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter catalog entries to the film and series title types."""
    entries = _parse_valid_lines(
        read_dataset(spark, data_dir, schemas.BASICS_DUMP), dumps.BASICS
    )
    return dumps.films_and_series(entries).select("dump_date", "tconst", "title_type")


def stamp_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lineage columns added to each feed record."""
    records = feed.explode_pull_records(
        feed.assemble_pulls(read_dataset(spark, data_dir, schemas.FEED_PAGES))
    )
    with_lineage = lineage.add_lineage_columns(
        records, col("pulled_at"), lineage.TRENDING_SOURCE
    )
    return with_lineage.drop("pulled_at", "raw_json")


def filter_enrichable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed records eligible for a detail lookup, with their request paths."""
    pulls = feed.assemble_pulls(read_dataset(spark, data_dir, schemas.FEED_PAGES))
    return details.build_detail_requests(feed.explode_pull_records(pulls))


def enrich_trending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each feed record to the response that supplied its details."""
    responses = read_dataset(spark, data_dir, schemas.DETAIL_RESPONSES)
    joined = details.join_responses(filter_enrichable(spark, data_dir), responses)
    return details.build_raw_detail_rows(joined).select(
        *schemas.FEED_POSITION, "media_type", "response_id"
    )


def normalize_trending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the columns of each raw trending row from its stored JSON."""
    records = read_dataset(spark, data_dir, schemas.TRENDING_LOG).select(
        "ingested_at", "raw_json"
    )
    return feed.normalize_trending(records).drop("raw_json")


def first_non_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's titles and release date, falling back from movie fields to TV fields."""
    return normalize_trending(spark, data_dir).select(
        *TRENDING_RECORD_KEY, "title", "original_title", "release_date"
    )


def field_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's media type, defaulting to `unknown` when the field is missing."""
    return normalize_trending(spark, data_dir).select(
        *TRENDING_RECORD_KEY, "media_type"
    )


def json_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's genre IDs as the JSON string stored in the raw table."""
    return normalize_trending(spark, data_dir).select(*TRENDING_RECORD_KEY, "genre_ids")


def normalize_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the columns of each raw detail row from its stored JSON."""
    records = read_dataset(spark, data_dir, schemas.DETAILS_LOG).select(
        "ingested_at", "raw_json"
    )
    flat = details.normalize_details(records, "raw_json")
    return flat.select(
        *TRENDING_RECORD_KEY,
        "imdb_id",
        "runtime",
        "revenue",
        "budget",
        "genres",
        "networks",
        "raw_json"
    )


def nested_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the nested IMDb ID from each detail record."""
    return normalize_details(spark, data_dir).select(*TRENDING_RECORD_KEY, "imdb_id")


def runtime_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each detail record's runtime, falling back to its first episode runtime."""
    return normalize_details(spark, data_dir).select(*TRENDING_RECORD_KEY, "runtime")


def snapshot_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each sighting's snapshot date from its ingestion timestamp."""
    sightings = read_dataset(spark, data_dir, schemas.TRENDING_LOG)
    return sightings.select(
        *TRENDING_RECORD_KEY, ntz_to_date("ingested_at").alias("snapshot_date")
    )


_SOURCES_BY_RAW_TABLE = {
    schemas.RAW_TRENDING: (schemas.FEED_PAGES,),
    schemas.RAW_DETAILS: (schemas.FEED_PAGES, schemas.DETAIL_RESPONSES),
    schemas.RAW_BASICS: (schemas.BASICS_DUMP,),
    schemas.RAW_RATINGS: (schemas.RATINGS_DUMP,),
}


def _append_by_day(
    spark: SparkSession, data_dir: str, raw_table: TableSpec
) -> tuple[DataFrame, Written]:
    """Load each landed day into a new raw table and return the table with the combined write statistics."""
    sources = _SOURCES_BY_RAW_TABLE[raw_table]
    landing = replay_landing(spark, data_dir, sources)
    scratch_tables = TableFolder.in_scratch(spark, "working")
    load_results = [
        load_landed(landing, scratch_tables, [day], tables=[raw_table])
        for day in landing.days(sources[0])
    ]
    write_stats = sum((result[raw_table.name] for result in load_results), Written())
    return scratch_tables.dated(raw_table).read(), write_stats


def append_trending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize and append each landed day with lineage, and return the raw trending table without `raw_json`."""
    return _append_by_day(spark, data_dir, schemas.RAW_TRENDING)[0].drop("raw_json")


def append_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize and append each landed day with lineage, and return the raw details table without its JSON columns."""
    return _append_by_day(spark, data_dir, schemas.RAW_DETAILS)[0].drop(
        "genres", "networks", "raw_json"
    )


def append_basics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and append each daily dump with lineage, and return the raw catalog table."""
    return _append_by_day(spark, data_dir, schemas.RAW_BASICS)[0]


def append_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and append each daily dump with lineage, and return the raw ratings table."""
    return _append_by_day(spark, data_dir, schemas.RAW_RATINGS)[0]


def rows_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and date counts reported by the daily loads of each raw table."""

    def load_and_count(raw_table: TableSpec) -> tuple[str, int, int]:
        _, write_stats = _append_by_day(spark, data_dir, raw_table)
        return raw_table.name, write_stats.rows, len(write_stats.dates)

    table_counts = map_concurrently(spark, load_and_count, schemas.RAW_TABLES)
    return spark.createDataFrame(
        table_counts, "table_name string, row_count bigint, date_count bigint"
    )
