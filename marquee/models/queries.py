"""Model entry points that read their inputs from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from marquee.models import launches, next_day, overviews, ratings, tags
from marquee.schemas import TITLE_OVERVIEWS, TRENDING_LOG
from marquee.sources.datasets import read_dataset, read_history, read_if_present


def forecast_next_day_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each title's next-day popularity, backtested over the last seven snapshots."""
    return next_day.forecast_popularity(read_history(spark, data_dir))


def predict_chart_exit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that a title drops out the next day, backtested over the last seven snapshots."""
    return next_day.predict_exit_probabilities(read_history(spark, data_dir))


def estimate_missing_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate catalog ratings for unrated titles from the feed's score and their metadata."""
    return ratings.estimate_ratings(read_history(spark, data_dir))


def network_genre_rating_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate network and genre ratings, each adjusted for the mix of the other."""
    return tags.estimate_rating_effects(read_history(spark, data_dir))


def related_titles_walk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each title's relatedness to the latest top titles through shared genres and networks."""
    return tags.personalized_pagerank(read_history(spark, data_dir))


def comparable_launches(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each launch, find the five other launches with the most similar first week."""
    return launches.find_comparable_launches(read_history(spark, data_dir))


def launch_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster launches into four groups by the shape of their first week, such as spike or slow burn."""
    return launches.cluster_launch_shapes(read_history(spark, data_dir))


def predict_genre_from_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a primary genre from the plot overview for titles that have no genre in the feed."""
    return overviews.predict_genres(read_dataset(spark, data_dir, TRENDING_LOG))


def overview_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract themes from the plot overviews and compute each theme's share of daily popularity."""
    overviews_df = read_if_present(spark, data_dir, TITLE_OVERVIEWS)
    return overviews.compute_theme_shares(
        read_dataset(spark, data_dir, TRENDING_LOG), overviews_df
    )
