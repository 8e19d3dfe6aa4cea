"""Entry points that run the trend analyses on the snapshot history in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from marquee.sources.datasets import read_history
from marquee.trends import charts, genres, lifecycles
from marquee.trends.rating_drivers import compute_rating_drivers


def trending_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run of consecutive snapshots in which a title stayed on the chart."""
    return lifecycles.find_streaks(read_history(spark, data_dir))


def title_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title's first appearance, peak, best rank and days from peak to half popularity."""
    return lifecycles.summarize_lifecycles(read_history(spark, data_dir))


def title_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an SCD Type 2 title dimension that tracks changes to name, genres and networks."""
    return lifecycles.build_title_versions(read_history(spark, data_dir))


def popularity_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a title's popularity is an outlier relative to its previous seven days."""
    return lifecycles.detect_spikes(read_history(spark, data_dir))


def catalog_resurgence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return back-catalog titles that re-enter the chart after a week or more, as licensing leads."""
    return lifecycles.detect_resurgences(read_history(spark, data_dir))


def smoothed_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title's exponentially smoothed daily popularity."""
    return lifecycles.smoothed(read_history(spark, data_dir))


def chart_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts of debuts, holdovers, comebacks and exits between consecutive snapshots."""
    return charts.compute_turnover(read_history(spark, data_dir))


def weekly_title_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly top 50 movies and top 50 shows, with each title's previous-week rank."""
    return charts.build_weekly_chart(read_history(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each weekly debut cohort that is trending in later weeks."""
    return charts.compute_cohort_retention(read_history(spark, data_dir))


def top_decile_breakouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return breakouts defined as each day's top decile by popularity gain, which is robust to outliers."""
    return charts.find_top_decile_gains(read_history(spark, data_dir))


def catalog_vs_new_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly engagement for new releases versus back catalog, with subtotals."""
    return charts.roll_up_by_title_age(read_history(spark, data_dir))


def genre_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each genre's share of daily popularity relative to its share over the previous seven days."""
    return genres.momentum(read_history(spark, data_dir))


def genre_rating_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each genre's daily rating change by departures, holdovers and arrivals, with its top contributor."""
    return compute_rating_drivers(read_history(spark, data_dir))


def genre_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the genre pairs that co-occur on trending titles, with their lift and weighted rating."""
    return genres.compute_pair_affinity(read_history(spark, data_dir))


def network_share_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each network's share of a genre's TV popularity and the genre's concentration index."""
    return genres.compute_network_shares(read_history(spark, data_dir))


def box_office_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue versus budget for trending movies, by genre."""
    return genres.box_office(read_history(spark, data_dir))


def approx_distinct_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct count of trending titles by genre, per day and over a rolling week."""
    return genres.estimate_distinct_titles(read_history(spark, data_dir))
