"""Report queries computed directly from a data directory's snapshot archive, for all dates or a single `day`."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from marquee.functions.ordering import order_by_popularity
from marquee.metrics.jobs import CATALOG, GENRES, NETWORKS, TRACKER, VELOCITY, Metric
from marquee.operators.calendar import filter_by_dates
from marquee.operators.ranking import top_per_group
from marquee.reports import boards
from marquee.sources.datasets import read_history


def _rows(metric: Metric, history: DataFrame, day: date | None) -> DataFrame:
    return metric.compute(history) if day is None else metric.rows_on(history, [day])


def _compute_metric(
    spark: SparkSession, data_dir: str, metric: Metric, day: date | None
) -> DataFrame:
    return _rows(metric, read_history(spark, data_dir), day)


def refresh_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return data freshness: the latest snapshot date and the number of distinct dates."""
    return boards.refresh_status(read_history(spark, data_dir))


def available_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the available snapshot dates, ranked latest first."""
    return boards.available_dates(read_history(spark, data_dir))


def popularity_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last seven snapshots of the five most popular titles on the latest date."""
    return boards.popularity_trend(read_history(spark, data_dir))


def top_trending(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Return the 20 most popular titles, with their trend direction and popularity change."""
    history = read_history(spark, data_dir)
    selected_snapshots = history if day is None else filter_by_dates(history, [day])
    # Prefilter to titles in a daily top 20, so only their rows are shuffled for the previous-day comparison.
    top_titles = top_per_group(
        selected_snapshots, boards.DAY, order_by_popularity(), boards.TOP_TITLES
    )
    top_title_history = history.join(
        broadcast(top_titles.select("tmdb_id")), "tmdb_id", "left_semi"
    )
    return boards.top_trending(_rows(TRACKER, top_title_history, day))


def top_velocity(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Return the 50 titles with the highest velocity scores."""
    return boards.top_velocity(_compute_metric(spark, data_dir, VELOCITY, day))


def breakout_titles(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Return the ten highest-scoring breakout and climbing titles."""
    return boards.breakout_titles(_compute_metric(spark, data_dir, VELOCITY, day))


def fading_titles(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Return the ten lowest-scoring fading titles among the top 50 by velocity score."""
    return boards.fading_titles(_compute_metric(spark, data_dir, VELOCITY, day))


def velocity_label_counts(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Count titles per label among the top 50 by velocity score."""
    return boards.velocity_label_counts(_compute_metric(spark, data_dir, VELOCITY, day))


def top_genres(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Return the 15 top-rated genres."""
    return boards.top_genres(_compute_metric(spark, data_dir, GENRES, day))


def genre_rating_vs_popularity(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Return rating vs. popularity for every rated genre."""
    return boards.genre_rating_vs_popularity(
        _compute_metric(spark, data_dir, GENRES, day)
    )


def top_networks(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Return the 25 top-rated TV networks."""
    return boards.top_networks(_compute_metric(spark, data_dir, NETWORKS, day))


def network_rating_vs_popularity(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Return rating vs. popularity for the rated networks in the top 25."""
    return boards.network_rating_vs_popularity(
        _compute_metric(spark, data_dir, NETWORKS, day)
    )


def decade_popularity(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Return mean popularity by release decade and media type."""
    return boards.decade_popularity(_compute_metric(spark, data_dir, CATALOG, day))


def decade_rating(
    spark: SparkSession, data_dir: str, day: date | None = None
) -> DataFrame:
    """Return mean rating by release decade and media type."""
    return boards.decade_rating(_compute_metric(spark, data_dir, CATALOG, day))
