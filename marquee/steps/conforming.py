"""Pipeline steps that transform raw records into the snapshot and its archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from marquee.functions import dates
from marquee.operators import calendar
from marquee.schemas import RATINGS_LOG, SNAPSHOT, SNAPSHOT_KEY, TITLE_HISTORY
from marquee.scratch import materialize
from marquee.snapshot import titles
from marquee.snapshot.logs import read_logs
from marquee.sources.datasets import (
    conform_to_spec,
    dataset_path,
    read_dataset,
    read_history,
)
from marquee.sources.tables import TableFolder

TRENDING_RECORD_COLUMNS = (
    *SNAPSHOT_KEY,
    "ingested_at",
    "media_type",
    "title",
    "popularity",
)


def _read_daily_trending(spark: SparkSession, data_dir: str) -> DataFrame:
    return titles.get_daily_trending(read_logs(spark, data_dir).trending)


def _read_daily_details(spark: SparkSession, data_dir: str) -> DataFrame:
    return titles.get_daily_details(read_logs(spark, data_dir).details)


def filter_ingest_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trending records for the latest ingestion date."""
    trending_df = read_logs(spark, data_dir).trending
    is_latest_day = calendar.is_on_dates(
        "ingested_at", calendar.collect_dates(trending_df, "ingested_at")[-1:]
    )
    return trending_df.filter(is_latest_day).select(
        "ingested_at", "tmdb_id", "title", "popularity"
    )


def latest_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest trending record per ID and day, including records with a null title."""
    return titles.get_latest_per_day(read_logs(spark, data_dir).trending).select(
        *TRENDING_RECORD_COLUMNS
    )


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated trending records that have a title and are included in the snapshot."""
    return _read_daily_trending(spark, data_dir).select(*TRENDING_RECORD_COLUMNS)


def latest_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest rating for each catalog title."""
    return titles.get_latest_ratings(read_dataset(spark, data_dir, RATINGS_LOG))


def genre_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the genre names parsed from each title's daily details."""
    return _read_daily_details(spark, data_dir).select(*SNAPSHOT_KEY, "genres")


def network_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the network names parsed from each title's daily details."""
    return _read_daily_details(spark, data_dir).select(*SNAPSHOT_KEY, "networks")


def join_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join daily trending records with their same-day details."""
    joined_df = titles.with_details(
        _read_daily_trending(spark, data_dir), _read_daily_details(spark, data_dir)
    )
    return joined_df.select(
        *SNAPSHOT_KEY,
        "title",
        "imdb_id",
        "runtime_minutes",
        "genres",
        "revenue",
        "budget"
    )


def join_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join daily details with the latest ratings on `imdb_id`."""
    joined_df = titles.with_ratings(
        _read_daily_details(spark, data_dir), latest_rating(spark, data_dir)
    )
    return joined_df.select(*SNAPSHOT_KEY, "imdb_id", "imdb_rating", "imdb_vote_count")


def project_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the conformed snapshot rows before they are written."""
    return titles.conform_titles(read_logs(spark, data_dir))


def release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the release year from each deduplicated trending record's release date."""
    year = dates.release_year(col("release_date")).alias("release_year")
    return _read_daily_trending(spark, data_dir).select(
        *SNAPSHOT_KEY, "release_date", year
    )


def scan_snapshot_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived snapshots, returning an empty DataFrame if there is no archive."""
    return read_history(spark, data_dir)


def conform_to_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archive into a new snapshot table, matching columns by name and casting to the declared types."""
    table = TableFolder.in_scratch(spark, "working").dated(SNAPSHOT)
    table.create()
    table.merge(
        conform_to_spec(
            spark.read.parquet(dataset_path(data_dir, TITLE_HISTORY)), SNAPSHOT
        )
    )
    return table.read()


def anti_join_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archived rows that publishing would retain because there is no new data for their date."""
    return calendar.exclude_dates_in(
        read_history(spark, data_dir), _read_daily_trending(spark, data_dir)
    )


def union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the rebuilt and archived rows, adding an `origin` column that identifies the source."""
    rebuilt_df = project_silver(spark, data_dir).withColumn("origin", lit("table"))
    return rebuilt_df.unionByName(
        read_history(spark, data_dir).withColumn("origin", lit("archive"))
    )


def merge_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the archive after merging in the rebuilt snapshots, without publishing."""
    rebuilt_df = materialize(project_silver(spark, data_dir), "rebuilt")
    return calendar.merge_snapshots(rebuilt_df, read_history(spark, data_dir))
