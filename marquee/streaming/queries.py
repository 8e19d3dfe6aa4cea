"""Queries that run the streaming jobs against a data directory.

The source tables are replayed in increments. Each job stops after an increment and restarts from its
checkpoint for the next one. The query returns the final output table.
"""

from pyspark.sql import DataFrame, SparkSession

from marquee.schemas import GENRE_PERFORMANCE, RAW_TRENDING, SNAPSHOT
from marquee.sources.replay import replay_incremental_files
from marquee.sources.tables import TableFolder
from marquee.streaming.feed import FEED_HEALTH, read_enriched
from marquee.streaming.jobs import STREAM_JOBS
from marquee.streaming.runtime import run_available_now
from marquee.streaming.sessions import read_sessions
from marquee.streaming.snapshots import LIVE_TRACKER


def _replay_stream_job(
    spark: SparkSession, data_dir: str, job_name: str
) -> TableFolder:
    job = STREAM_JOBS[job_name]
    tables = TableFolder.in_scratch(spark, "streamed")
    for input_dir in replay_incremental_files(spark, data_dir, job.sources):
        run_available_now(job.writer(input_dir, tables))
    return tables


def stream_ingest_trending_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw trending table, loaded incrementally as each pull's pages arrive."""
    return (
        _replay_stream_job(spark, data_dir, "feed")
        .dated(RAW_TRENDING)
        .read()
        .drop("raw_json", "ingest_date")
    )


def stream_hourly_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's hourly volume and data quality metrics."""
    return (
        _replay_stream_job(spark, data_dir, "health")
        .dated(FEED_HEALTH)
        .read()
        .drop("ingest_date")
    )


def stream_enriched_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sighting joined to the details from the same ingestion run."""
    return read_enriched(_replay_stream_job(spark, data_dir, "enrichment"))


def stream_silver_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily snapshot, updated incrementally as sightings, details and ratings arrive."""
    return _replay_stream_job(spark, data_dir, "snapshot").dated(SNAPSHOT).read()


def stream_trending_tracker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return day-over-day trend direction and velocity, updated directly from the sightings stream."""
    return _replay_stream_job(spark, data_dir, "tracker").dated(LIVE_TRACKER).read()


def stream_genre_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the genre performance table, updated incrementally as snapshot rows are published."""
    return _replay_stream_job(spark, data_dir, "genres").dated(GENRE_PERFORMANCE).read()


def stream_title_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title's sessions, the periods during which it stays in the live feed."""
    return read_sessions(_replay_stream_job(spark, data_dir, "sessions"))
