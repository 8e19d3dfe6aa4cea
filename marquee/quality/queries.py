"""Data quality audits over a data directory."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join

from marquee.functions.text import NAME_SEPARATOR
from marquee.quality import raw_logs, snapshots, volume
from marquee.schemas import BASICS_LOG, DETAILS_LOG, RATINGS_LOG, TRENDING_LOG
from marquee.snapshot.logs import read_logs
from marquee.snapshot.titles import conform_titles
from marquee.sources.datasets import read_dataset, read_history

# The ID column of each raw log, expected to be unique within a load.
LOG_IDS = {
    TRENDING_LOG: "tmdb_id",
    DETAILS_LOG: "tmdb_id",
    BASICS_LOG: "tconst",
    RATINGS_LOG: "tconst",
}

# Fields of a trending record that have no column in the raw table.
UNLOADED_FIELDS = {
    "original_language": "string",
    "poster_path": "string",
    "adult": "boolean",
    "has_trailer": "boolean",
    "origin_country": "array<string>",
}


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null, duplicate and conflicting IDs within each load of the four raw logs."""
    violation_dfs = (
        raw_logs.find_key_violations_per_load(
            read_dataset(spark, data_dir, spec), spec.name, id_column
        )
        for spec, id_column in LOG_IDS.items()
    )
    return reduce(DataFrame.unionByName, violation_dfs)


def replay_raw_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the language, poster, flags and countries of each title per day from the raw JSON."""
    extracted_df = raw_logs.extract_raw_fields(
        read_dataset(spark, data_dir, TRENDING_LOG), UNLOADED_FIELDS
    )
    countries = array_join("origin_country", NAME_SEPARATOR)
    return extracted_df.withColumn("origin_countries", countries).drop("origin_country")


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the feed's JSON fields per day to detect added, removed and empty fields."""
    return raw_logs.profile_field_presence(read_dataset(spark, data_dir, TRENDING_LOG))


def silver_row_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many raw trending rows reached the snapshot each day, and why the rest were dropped."""
    return raw_logs.reconcile_rows(read_dataset(spark, data_dir, TRENDING_LOG))


def media_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IDs shared by a movie and a show, which the snapshot deduplicates into one title."""
    return raw_logs.find_id_collisions(read_dataset(spark, data_dir, TRENDING_LOG))


def enrichment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the completeness of each archived snapshot, and which dates are missing entirely."""
    return snapshots.compute_coverage(read_history(spark, data_dir))


def archive_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what publishing a rebuild from the raw logs would add, remove or change in the archive."""
    return snapshots.detect_drift(
        read_history(spark, data_dir), conform_titles(read_logs(spark, data_dir))
    )


def approx_popularity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily popularity quantiles, to check whether fixed popularity thresholds are still appropriate."""
    return volume.estimate_popularity_quantiles(
        read_dataset(spark, data_dir, TRENDING_LOG)
    )


def approx_most_sighted_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy hitters: titles that account for at least 1% of a day's raw feed."""
    return volume.find_heavy_hitters(read_dataset(spark, data_dir, TRENDING_LOG))
