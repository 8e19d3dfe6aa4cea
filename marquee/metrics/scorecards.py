"""Aggregate metrics, with one row per group of titles and day.

All reduce to sums and counts with map-side partial aggregation, so a very common genre does not cause skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, explode, trim

from marquee.functions.dates import release_decade
from marquee.functions.media import TV
from marquee.functions.scoring import weighted_rating
from marquee.functions.text import split_list

# Genres and networks with fewer mentions on a day have too small a sample to score.
MIN_TITLE_COUNT = 3

# Inclusive range of release years covered by the catalog metric.
FIRST_RELEASE_YEAR = 1950
LAST_RELEASE_YEAR = 2025


def explode_names(snapshots: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Explode the delimited list in `input_col` into trimmed, non-empty `output_col` values, keeping duplicates."""
    # Cleaning after the explode, not inside the array, keeps the scan and aggregation in one whole-stage codegen loop.
    exploded = snapshots.withColumn(output_col, explode(split_list(col(input_col))))
    return exploded.withColumn(output_col, trim(output_col)).filter(
        col(output_col) != ""
    )


def filter_tv_shows(snapshots: DataFrame) -> DataFrame:
    """Keep only TV rows. Movies never count toward a network, even if they list one."""
    return snapshots.filter(col("media_type") == TV)


def filter_by_min_count(
    groups: DataFrame, min_mentions: int = MIN_TITLE_COUNT
) -> DataFrame:
    """Keep groups whose `title_count` is at least `min_mentions`."""
    return groups.filter(col("title_count") >= min_mentions)


def filter_by_release_year(
    snapshots: DataFrame,
    first_year: int = FIRST_RELEASE_YEAR,
    last_year: int = LAST_RELEASE_YEAR,
) -> DataFrame:
    """Keep rows with a non-null release year between `first_year` and `last_year`, inclusive."""
    return snapshots.filter(col("release_year").between(first_year, last_year))


def genre_performance(
    snapshots: DataFrame, min_mentions: int = MIN_TITLE_COUNT
) -> DataFrame:
    """Compute each genre's mention count, vote-weighted rating and mean popularity. Supports streaming input."""
    genres = (
        explode_names(snapshots, "genres", "genre")
        .groupBy("snapshot_date", "genre")
        .agg(
            count("*").alias("title_count"),
            weighted_rating().alias("weighted_imdb_rating"),
            avg("popularity").alias("avg_popularity"),
        )
    )
    return filter_by_min_count(genres, min_mentions)


def network_scorecard(
    snapshots: DataFrame, min_mentions: int = MIN_TITLE_COUNT
) -> DataFrame:
    """Compute each TV network's mention count, mean rating and mean popularity."""
    networks = (
        explode_names(filter_tv_shows(snapshots), "networks", "network")
        .groupBy("snapshot_date", "network")
        .agg(
            count("*").alias("title_count"),
            avg("imdb_rating").alias("avg_imdb_rating"),
            avg("popularity").alias("avg_popularity"),
        )
    )
    return filter_by_min_count(networks, min_mentions)


def aggregate_by_decade(snapshots: DataFrame) -> DataFrame:
    """Compute title count, mean popularity and mean rating by release decade and media type, keeping null keys."""
    return snapshots.groupBy(
        "snapshot_date",
        release_decade(col("release_year")).alias("release_decade"),
        "media_type",
    ).agg(
        count("*").alias("title_count"),
        avg("popularity").alias("avg_popularity"),
        avg("imdb_rating").alias("avg_imdb_rating"),
    )


def catalog_engagement(
    snapshots: DataFrame,
    first_year: int = FIRST_RELEASE_YEAR,
    last_year: int = LAST_RELEASE_YEAR,
) -> DataFrame:
    """Compare back catalog with new releases by decade. Rows without a media type are dropped to avoid null keys."""
    valid_df = snapshots.filter(col("media_type").isNotNull())
    return aggregate_by_decade(filter_by_release_year(valid_df, first_year, last_year))


def untyped_catalog_rows(snapshots: DataFrame) -> DataFrame:
    """Return the rows that `catalog_engagement` excludes only because their media type is null."""
    return filter_by_release_year(snapshots).filter(col("media_type").isNull())
