"""Transformations that conform the raw logs to one row per title per day.

The date is part of every key, so the same query plan handles a single date or a multi-year backfill.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from marquee.functions.dates import ntz_to_date, release_year
from marquee.functions.json_fields import joined_names
from marquee.operators.joins import lookup_join
from marquee.operators.latest import latest_per_key
from marquee.schemas import SNAPSHOT

# Tie-breakers for records with the same title ID and timestamp. Records ingested by this library include
# their feed position; records from other logs can only be distinguished by their raw JSON.
BY_FEED_POSITION = ("pull_id", "record_no")
BY_RECORD_TEXT = ("raw_json",)

RATING_RECENCY = ("rated_at", "imdb_vote_count", "imdb_rating")


class RawLogs(NamedTuple):
    """Snapshot inputs. `ratings` has one row per `tconst`, as returned by `get_latest_ratings`."""

    trending: DataFrame
    details: DataFrame
    ratings: DataFrame
    tie_break: Sequence[str] = BY_RECORD_TEXT


def get_latest_per_day(
    raw_df: DataFrame, tie_break: Sequence[str] = BY_RECORD_TEXT
) -> DataFrame:
    """Return the latest trending or detail record per ID and day, adding the day as `snapshot_date`.

    Media type is not part of the key, so a movie and a show with the same ID are deduplicated to one title.
    """
    keyed_df = raw_df.filter(col("tmdb_id").isNotNull()).withColumn(
        "snapshot_date", ntz_to_date("ingested_at")
    )
    return latest_per_key(
        keyed_df, ["tmdb_id", "snapshot_date"], ["ingested_at", *tie_break]
    )


def get_daily_trending(
    trending_df: DataFrame, tie_break: Sequence[str] = BY_RECORD_TEXT
) -> DataFrame:
    """Return the latest trending record per ID and day, dropping records with a null title.

    The filter runs after deduplication, so an older record is never used as a fallback for a null title.
    """
    return get_latest_per_day(trending_df, tie_break).filter(col("title").isNotNull())


def get_daily_details(
    details_df: DataFrame, tie_break: Sequence[str] = BY_RECORD_TEXT
) -> DataFrame:
    """Return the latest details per title and day, with genre and network names concatenated into strings."""
    return get_latest_per_day(details_df, tie_break).select(
        "tmdb_id",
        "snapshot_date",
        "imdb_id",
        col("runtime").alias("runtime_minutes"),
        joined_names(col("genres")).alias("genres"),
        joined_names(col("networks")).alias("networks"),
        "revenue",
        "budget",
    )


def normalize_ratings(ratings_log_df: DataFrame) -> DataFrame:
    """Drop ratings with a null `tconst` and rename columns to the names used downstream."""
    return ratings_log_df.filter(col("tconst").isNotNull()).select(
        "tconst",
        col("average_rating").alias("imdb_rating"),
        col("num_votes").alias("imdb_vote_count"),
        col("ingested_at").alias("rated_at"),
    )


def get_latest_ratings(ratings_log_df: DataFrame) -> DataFrame:
    """Return the latest rating for each catalog title across all loads."""
    return latest_per_key(normalize_ratings(ratings_log_df), ["tconst"], RATING_RECENCY)


def with_details(trending_df: DataFrame, details_df: DataFrame) -> DataFrame:
    """Left join same-day details, filling null genres and networks with empty strings."""
    joined_df = trending_df.join(details_df, ["tmdb_id", "snapshot_date"], "left")
    return joined_df.fillna("", ["genres", "networks"])


def with_ratings(df: DataFrame, ratings_df: DataFrame) -> DataFrame:
    """Join ratings on `imdb_id`. The join key may be duplicated or null in many rows of `df`."""
    lookup_df = ratings_df.select(
        col("tconst").alias("imdb_id"), "imdb_rating", "imdb_vote_count"
    )
    return lookup_join(df, lookup_df, ["imdb_id"])


def select_snapshot_columns(joined_df: DataFrame) -> DataFrame:
    """Project the joined trending, details and ratings data onto the snapshot columns."""
    return joined_df.withColumns(
        {
            "release_year": release_year(col("release_date")),
            "tmdb_vote_average": col("vote_average"),
            "tmdb_vote_count": col("vote_count"),
        }
    ).select(*SNAPSHOT.columns)


def conform_titles(logs: RawLogs) -> DataFrame:
    """Build the snapshot rows for every day in the logs.

    The latest ratings are used even for historical dates. They are joined to the details first, so the
    final join leaves the rows partitioned by the snapshot key, ready for key validation.
    """
    details_df = with_ratings(
        get_daily_details(logs.details, logs.tie_break), logs.ratings
    )
    return select_snapshot_columns(
        with_details(get_daily_trending(logs.trending, logs.tie_break), details_df)
    )


def get_latest_titles(snapshots_df: DataFrame) -> DataFrame:
    """Return the latest snapshot row for each title."""
    return latest_per_key(snapshots_df, ["tmdb_id"], ["snapshot_date"])
