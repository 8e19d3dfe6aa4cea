"""Scoring steps that compute the five metrics from the archived snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, size

from marquee.functions import dates
from marquee.functions.text import NAME_SEPARATOR, split_names
from marquee.metrics import movement, scorecards
from marquee.schemas import SNAPSHOT_KEY
from marquee.sources.datasets import read_history

COMPARISON_COLUMNS = (*SNAPSHOT_KEY, "popularity", "previous_popularity")


def _compute_daily_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return movement.with_daily_change(read_history(spark, data_dir))


def join_previous_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title's popularity with its value on the previous calendar day."""
    return _compute_daily_changes(spark, data_dir).select(*COMPARISON_COLUMNS)


def popularity_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the day-over-day change with the current and previous popularity."""
    return _compute_daily_changes(spark, data_dir).select(
        *COMPARISON_COLUMNS, "popularity_change"
    )


def trend_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trend direction with the current and previous popularity."""
    return _compute_daily_changes(spark, data_dir).select(
        *COMPARISON_COLUMNS, "trend_direction"
    )


def snapshot_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each popularity change with the minimum and maximum change for its date."""
    with_bounds = movement.with_change_bounds(_compute_daily_changes(spark, data_dir))
    return with_bounds.select(
        *SNAPSHOT_KEY, "popularity_change", "lowest_change", "highest_change"
    )


def minmax_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each popularity change with its min-max scaled velocity score."""
    scored = movement.with_velocity(_compute_daily_changes(spark, data_dir))
    return scored.select(*SNAPSHOT_KEY, "popularity_change", "velocity_score")


def velocity_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each velocity label with the popularity and score it is derived from."""
    scored = movement.with_velocity(_compute_daily_changes(spark, data_dir))
    return scored.select(
        *SNAPSHOT_KEY, "popularity", "velocity_score", "velocity_label"
    )


def split_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's stored genres with the cleaned values used by the metrics."""
    cleaned = array_join(split_names(col("genres")), NAME_SEPARATOR).alias(
        "cleaned_genres"
    )
    return read_history(spark, data_dir).select(*SNAPSHOT_KEY, "genres", cleaned)


def filter_blank_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows with at least one non-blank genre."""
    tagged = read_history(spark, data_dir).filter(size(split_names(col("genres"))) > 0)
    return tagged.select(*SNAPSHOT_KEY, "genres")


def explode_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each genre list into one row per entry."""
    return scorecards.explode_names(
        read_history(spark, data_dir), "genres", "genre"
    ).select(*SNAPSHOT_KEY, "genre")


def filter_tv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the TV rows used by the network scorecard."""
    return scorecards.filter_tv_shows(read_history(spark, data_dir)).select(
        *SNAPSHOT_KEY, "title", "networks"
    )


def weighted_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the vote-weighted rating of every genre, including those below the minimum group size."""
    genres = scorecards.genre_performance(read_history(spark, data_dir), min_mentions=1)
    return genres.drop("avg_popularity")


def min_group_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the genres that meet the minimum group size for publication."""
    return scorecards.filter_by_min_count(weighted_rating(spark, data_dir)).drop(
        "weighted_imdb_rating"
    )


def filter_release_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows whose release year is within the catalog range."""
    return scorecards.filter_by_release_year(read_history(spark, data_dir)).select(
        *SNAPSHOT_KEY, "release_year"
    )


def release_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's release year and decade."""
    decade = dates.release_decade(col("release_year")).alias("release_decade")
    return read_history(spark, data_dir).select(*SNAPSHOT_KEY, "release_year", decade)


def group_count_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute title counts and averages by decade and media type, including out-of-range years and null types."""
    return scorecards.aggregate_by_decade(read_history(spark, data_dir))
