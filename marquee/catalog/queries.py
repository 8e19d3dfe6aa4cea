"""Catalog jobs that read their inputs from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from marquee.catalog import genres, linking, ratings, titles
from marquee.catalog.vote_growth import compute_vote_growth
from marquee.schemas import (
    BASICS_LOG,
    CURRENT_RATINGS,
    DETAILS_LOG,
    RATED_CATALOG,
    RATINGS_LOG,
    TRENDING_LOG,
)
from marquee.snapshot.titles import (
    get_daily_details,
    get_daily_trending,
    get_latest_ratings,
    with_details,
)
from marquee.sources.datasets import read_dataset, read_history
from marquee.sources.tables import TableFolder


def _read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    latest_ratings_df = get_latest_ratings(read_dataset(spark, data_dir, RATINGS_LOG))
    return titles.rated_catalog(
        read_dataset(spark, data_dir, BASICS_LOG), latest_ratings_df
    )


def rated_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the current typed catalog with its latest ratings and return the stored rows."""
    table = TableFolder.in_scratch(spark, "working").versioned(RATED_CATALOG)
    table.replace(_read_catalog(spark, data_dir))
    return table.read()


def catalog_genre_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten catalog titles per genre by Bayesian average rating."""
    return titles.rank_titles_by_genre(_read_catalog(spark, data_dir))


def catalog_trending_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of catalog titles that ever trended and compare their ratings with the rest."""
    return titles.compute_trending_reach(
        _read_catalog(spark, data_dir), read_history(spark, data_dir)
    )


def trending_vote_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each trending title's catalog vote growth with that of similar non-trending titles."""
    log_dfs = (
        read_dataset(spark, data_dir, spec) for spec in (RATINGS_LOG, DETAILS_LOG)
    )
    return compute_vote_growth(_read_catalog(spark, data_dir), *log_dfs)


def upsert_current_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each ratings load in order into a new current ratings table and return its rows."""
    table = TableFolder.in_scratch(spark, "working").versioned(CURRENT_RATINGS)
    ratings.merge_pending_loads(table, read_dataset(spark, data_dir, RATINGS_LOG))
    return table.read()


def rating_dump_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a change log of added, removed and changed titles from the full ratings dumps."""
    return ratings.build_change_log(read_dataset(spark, data_dir, RATINGS_LOG))


def ratings_as_of_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the point-in-time rating for each snapshot row, flagged if it differs from the latest rating."""
    trending_df = get_daily_trending(read_dataset(spark, data_dir, TRENDING_LOG))
    enriched_df = with_details(
        trending_df, get_daily_details(read_dataset(spark, data_dir, DETAILS_LOG))
    )
    return ratings.join_ratings_as_of(
        enriched_df, read_dataset(spark, data_dir, RATINGS_LOG)
    )


def rating_source_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare feed scores with catalog ratings by media type and vote count bucket."""
    return ratings.compare_rating_sources(read_history(spark, data_dir))


def match_unlinked_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match trending titles without an external id to catalog entries and their ratings."""
    return linking.match_by_name(
        read_history(spark, data_dir), _read_catalog(spark, data_dir)
    )


def title_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster feed entries that are connected by shared or changed external ids."""
    details_df = read_dataset(spark, data_dir, DETAILS_LOG)
    return linking.build_identity_clusters(read_history(spark, data_dir), details_df)


def fill_missing_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute genres for snapshot rows whose details provide none."""
    trending_df = read_dataset(spark, data_dir, TRENDING_LOG)
    return genres.impute_genres(trending_df, read_dataset(spark, data_dir, DETAILS_LOG))
