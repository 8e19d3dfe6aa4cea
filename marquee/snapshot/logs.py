"""Readers for the raw logs used to build a snapshot."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, lit

from marquee import schemas
from marquee.operators.calendar import is_on_dates
from marquee.operators.joins import lookup_join
from marquee.snapshot.titles import BY_FEED_POSITION, RawLogs, get_latest_ratings
from marquee.sources.datasets import read_dataset
from marquee.sources.tables import TableFolder


def read_logs(
    spark: SparkSession, data_dir: str, days: Collection[date] | None = None
) -> RawLogs:
    """Read the raw logs from a data directory, optionally filtered to `days`.

    Most catalog titles never trend, so ratings are filtered to the IDs in the details log before deduplication.
    """
    date_filter = lit(True) if days is None else is_on_dates("ingested_at", days)
    trending_df = read_dataset(spark, data_dir, schemas.TRENDING_LOG).filter(
        date_filter
    )
    details_df = read_dataset(spark, data_dir, schemas.DETAILS_LOG).filter(date_filter)
    ids_df = details_df.select(col("imdb_id").alias("tconst")).distinct()
    ratings_df = read_dataset(spark, data_dir, schemas.RATINGS_LOG)
    return RawLogs(
        trending_df,
        details_df,
        get_latest_ratings(lookup_join(ratings_df, ids_df, ["tconst"], "left_semi")),
    )


def read_stored_logs(working_tables: TableFolder, days: Collection[date]) -> RawLogs:
    """Read the raw tables loaded by the daily runs for `days`, along with the current ratings."""
    return RawLogs(
        working_tables.dated(schemas.RAW_TRENDING).read(days),
        working_tables.dated(schemas.RAW_DETAILS).read(days),
        working_tables.versioned(schemas.CURRENT_RATINGS).read(),
        BY_FEED_POSITION,
    )
