"""Transformations from metric tables to reports. Each accepts input with one or many snapshot dates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, broadcast, col, dense_rank, desc, row_number

from marquee.functions.dates import decade_label
from marquee.functions.ordering import (
    order_by_rating,
    order_by_velocity,
    order_by_popularity,
)
from marquee.functions.scoring import direction_symbol
from marquee.operators.calendar import collect_dates, filter_by_dates, build_timeline
from marquee.operators.ranking import top_per_group

DAY = ["snapshot_date"]
TOP_TITLES = 20

# Number of top-scoring titles per day in the candidate pool that all velocity reports select from.
VELOCITY_POOL_SIZE = 50
GAINING_LABELS = ("breakout", "climbing")

# Human-readable column headers for displaying reports.
DISPLAY_NAMES = {
    "title": "Title",
    "media_type": "Type",
    "popularity": "Score",
    "popularity_change": "Δ vs Yesterday",
    "network": "Network",
    "title_count": "# Titles",
    "avg_imdb_rating": "Avg IMDb Rating",
    "avg_popularity": "Avg Popularity",
    "velocity_label": "Label",
}


def format_for_display(report: DataFrame) -> DataFrame:
    """Sort a dated report by date descending, then by rank or its second column, and apply the display names."""
    if "snapshot_date" in report.columns:
        sort_column = "rank" if "rank" in report.columns else report.columns[1]
        report = report.orderBy(desc("snapshot_date"), sort_column)
    return report.withColumnsRenamed(DISPLAY_NAMES)


def filter_rated(df: DataFrame, rating_column: str) -> DataFrame:
    """Return the rows where `rating_column` is not null."""
    return df.filter(col(rating_column).isNotNull())


def filter_by_labels(velocity: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Return the rows whose velocity label is in `labels`."""
    return velocity.filter(col("velocity_label").isin(*labels))


def refresh_status(tracker: DataFrame) -> DataFrame:
    """Return a single row with the latest snapshot date and the number of distinct dates."""
    dates = tracker.select("snapshot_date").distinct()
    return dates.agg(
        F.max("snapshot_date").alias("latest_date"), F.count("*").alias("date_count")
    )


def available_dates(tracker: DataFrame) -> DataFrame:
    """Return the distinct snapshot dates, with the latest ranked 1."""
    return build_timeline(tracker).select("snapshot_date", col("recency").alias("rank"))


def top_trending(tracker: DataFrame, count: int = TOP_TITLES) -> DataFrame:
    """Return the most popular titles per date, with a symbol for their trend direction."""
    return top_per_group(tracker, DAY, order_by_popularity(), count).select(
        "snapshot_date",
        "rank",
        "tmdb_id",
        direction_symbol(col("trend_direction")).alias("direction"),
        "title",
        "media_type",
        "popularity",
        "popularity_change",
    )


def filter_by_top_title_names(
    tracker: DataFrame, latest_snapshot: DataFrame, leaders: int = 5
) -> DataFrame:
    """Filter `tracker` to the most popular titles in `latest_snapshot`, joining on title text rather than id."""
    top_names = (
        latest_snapshot.orderBy(*order_by_popularity()).limit(leaders).select("title")
    )
    return tracker.join(broadcast(top_names), "title", "left_semi")


def popularity_trend(
    tracker: DataFrame, leaders: int = 5, snapshots: int = 7
) -> DataFrame:
    """Return the recent popularity of the latest date's top titles, or no rows if there is only one date."""
    dates = collect_dates(tracker)
    recent = filter_by_dates(tracker, dates[-snapshots:] if len(dates) > 1 else [])
    trend = filter_by_top_title_names(
        recent, filter_by_dates(tracker, dates[-1:]), leaders
    )
    return trend.select("snapshot_date", "tmdb_id", "title", "popularity")


def top_velocity(velocity: DataFrame, pool: int = VELOCITY_POOL_SIZE) -> DataFrame:
    """Return the titles with the highest velocity scores per date."""
    return top_per_group(velocity, DAY, order_by_velocity(), pool).select(
        "snapshot_date",
        "rank",
        "tmdb_id",
        "title",
        "media_type",
        "velocity_score",
        "velocity_label",
    )


def breakout_titles(
    velocity: DataFrame, count: int = 10, pool: int = VELOCITY_POOL_SIZE
) -> DataFrame:
    """Return the highest-scoring breakout and climbing titles in the velocity pool."""
    gaining = filter_by_labels(top_velocity(velocity, pool), GAINING_LABELS)
    return top_per_group(gaining, DAY, order_by_velocity(), count).drop("media_type")


def bottom_by_velocity(velocity: DataFrame, count: int = 10) -> DataFrame:
    """Return the lowest-scoring rows per date, ranked by velocity score descending."""
    bottom_rows = top_per_group(
        velocity, DAY, [asc("velocity_score"), desc("tmdb_id")], count
    )
    return top_per_group(bottom_rows, DAY, order_by_velocity(), count)


def fading_titles(
    velocity: DataFrame, count: int = 10, pool: int = VELOCITY_POOL_SIZE
) -> DataFrame:
    """Return the lowest-scoring fading titles in the velocity pool. Titles outside the pool are excluded."""
    fading = filter_by_labels(top_velocity(velocity, pool), ["fading"])
    return bottom_by_velocity(fading, count).drop("media_type", "velocity_label")


def count_by_label(velocity: DataFrame) -> DataFrame:
    """Count rows per date and velocity label, ranked by count descending."""
    counts = velocity.groupBy("snapshot_date", "velocity_label").agg(
        F.count("*").alias("title_count")
    )
    rank_window = Window.partitionBy("snapshot_date").orderBy(
        desc("title_count"), "velocity_label"
    )
    return counts.withColumn("rank", row_number().over(rank_window))


def velocity_label_counts(
    velocity: DataFrame, pool: int = VELOCITY_POOL_SIZE
) -> DataFrame:
    """Return the distribution of labels in the velocity pool."""
    return count_by_label(top_velocity(velocity, pool))


def top_genres(genres: DataFrame, count: int = 15) -> DataFrame:
    """Return the top-rated genres per date, excluding unrated genres."""
    rating_column = "weighted_imdb_rating"
    top_rated = top_per_group(
        filter_rated(genres, rating_column),
        DAY,
        order_by_rating(rating_column, "genre"),
        count,
    )
    return top_rated.select("snapshot_date", "rank", "genre", rating_column)


def genre_rating_vs_popularity(genres: DataFrame) -> DataFrame:
    """Return scatter plot data for rated genres: popularity vs. rating, sized by title count."""
    return filter_rated(genres, "weighted_imdb_rating").select(
        "snapshot_date",
        "genre",
        "avg_popularity",
        "weighted_imdb_rating",
        "title_count",
    )


def top_networks(networks: DataFrame, count: int = 25) -> DataFrame:
    """Return the top-rated networks per date, with unrated networks ranked last."""
    top_rated = top_per_group(
        networks, DAY, order_by_rating("avg_imdb_rating", "network"), count
    )
    return top_rated.select(
        "snapshot_date",
        "rank",
        "network",
        "title_count",
        "avg_imdb_rating",
        "avg_popularity",
    )


def network_rating_vs_popularity(networks: DataFrame, count: int = 25) -> DataFrame:
    """Return scatter plot data for the top networks with a rating: popularity vs. rating, sized by title count."""
    return filter_rated(top_networks(networks, count), "avg_imdb_rating").select(
        "snapshot_date", "network", "avg_popularity", "avg_imdb_rating", "title_count"
    )


def _decade() -> Column:
    return decade_label(col("release_decade")).alias("decade")


def decade_popularity(catalog: DataFrame) -> DataFrame:
    """Return mean popularity by decade and media type. `decade_no` ranks each date's decades, oldest first."""
    decade_window = Window.partitionBy("snapshot_date").orderBy("release_decade")
    decade_no = dense_rank().over(decade_window).alias("decade_no")
    return catalog.select(
        "snapshot_date", _decade(), "media_type", decade_no, "avg_popularity"
    )


def decade_rating(catalog: DataFrame) -> DataFrame:
    """Return mean rating by decade and media type, excluding unrated groups."""
    rated_groups = filter_rated(catalog, "avg_imdb_rating")
    return rated_groups.select(
        "snapshot_date", _decade(), "media_type", "avg_imdb_rating"
    )
