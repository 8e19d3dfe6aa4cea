"""Reporting steps that build reports from the metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from marquee.functions import dates, ordering, scoring
from marquee.metrics import movement, scorecards
from marquee.operators import calendar
from marquee.operators.ranking import top_per_group
from marquee.reports import boards
from marquee.schemas import SNAPSHOT_KEY
from marquee.sources.datasets import read_history

CHART_ENTRY_COLUMNS = (*SNAPSHOT_KEY, "title", "popularity")


def _compute_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    return movement.content_velocity(read_history(spark, data_dir))


def distinct_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct snapshot date with the previous and next snapshot dates."""
    return calendar.build_timeline(read_history(spark, data_dir)).select(
        "snapshot_date",
        col("previous").alias("previous_date"),
        col("next").alias("next_date"),
    )


def count_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct snapshot dates."""
    return boards.refresh_status(read_history(spark, data_dir)).select("date_count")


def last_n_dates(spark: SparkSession, data_dir: str, count: int = 7) -> DataFrame:
    """Return the latest `count` dates that have data."""
    return calendar.get_latest_dates(read_history(spark, data_dir), count)


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the titles in the latest snapshot."""
    return calendar.get_latest_snapshot(read_history(spark, data_dir)).select(
        *CHART_ENTRY_COLUMNS
    )


def filter_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the titles for all dates except the latest, the starting state for a rerun of that date."""
    history = read_history(spark, data_dir)
    return calendar.filter_by_dates(
        history, calendar.collect_dates(history)[:-1]
    ).select(*CHART_ENTRY_COLUMNS)


def semi_join_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full history of titles whose name matches a top title in the latest snapshot."""
    history = read_history(spark, data_dir)
    return boards.filter_by_top_title_names(
        history, calendar.get_latest_snapshot(history)
    ).select(*CHART_ENTRY_COLUMNS)


def top_k(spark: SparkSession, data_dir: str, count: int = 50) -> DataFrame:
    """Return the `count` most popular titles per date, with their rank."""
    entries = read_history(spark, data_dir).select(*CHART_ENTRY_COLUMNS)
    return top_per_group(entries, boards.DAY, ordering.order_by_popularity(), count)


def bottom_k(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the lowest velocity scores per date, including those outside the fading list's candidate pool."""
    return boards.bottom_by_velocity(_compute_velocity(spark, data_dir), count)


def filter_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all titles labeled `breakout` or `climbing`, before any top-N limit."""
    return boards.filter_by_labels(
        _compute_velocity(spark, data_dir), boards.GAINING_LABELS
    )


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all titles by date and velocity label."""
    return boards.count_by_label(_compute_velocity(spark, data_dir))


def direction_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title's trend direction with its display symbol."""
    symbol = scoring.direction_symbol(col("trend_direction")).alias("direction")
    tracker = movement.trending_tracker(read_history(spark, data_dir))
    return tracker.select(*SNAPSHOT_KEY, "trend_direction", symbol)


def drop_unrated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all networks with a non-null rating, before any top-N limit."""
    return boards.filter_rated(
        scorecards.network_scorecard(read_history(spark, data_dir)), "avg_imdb_rating"
    )


def sort_by_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the genre table by date, then by rating descending with nulls last."""
    genres = scorecards.genre_performance(read_history(spark, data_dir))
    return genres.orderBy(
        "snapshot_date", *ordering.order_by_rating("weighted_imdb_rating", "genre")
    )


def sort_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the catalog table by date descending, then by decade and media type ascending."""
    catalog = scorecards.catalog_engagement(read_history(spark, data_dir))
    return catalog.orderBy(desc("snapshot_date"), "release_decade", "media_type")


def decade_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each group in the catalog table with its decade's display label."""
    label = dates.decade_label(col("release_decade")).alias("decade")
    catalog = scorecards.catalog_engagement(read_history(spark, data_dir))
    return catalog.select("snapshot_date", "release_decade", "media_type", label)


def project_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the network scorecard with display column names."""
    return boards.format_for_display(
        scorecards.network_scorecard(read_history(spark, data_dir))
    )
