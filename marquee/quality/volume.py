"""Single-pass approximate statistics for the feed, using a small mergeable sketch per group of any size."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, inline, percentile_approx

from marquee.functions.dates import ntz_to_date
from marquee.functions.media import media_type_or_unknown

PERCENTILES = (25, 50, 75, 99)

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000

# Number of counters in the frequent-items sketch. Count error is at most 3.5 * total rows / MAX_TRACKED_IDS.
MAX_TRACKED_IDS = 10_000


def estimate_popularity_quantiles(trending: DataFrame) -> DataFrame:
    """Return approximate popularity percentiles by day and media type. Values are not interpolated."""
    probabilities = [percentile / 100 for percentile in PERCENTILES]
    return (
        trending.filter(col("popularity").isNotNull())
        .groupBy(
            ntz_to_date("ingested_at").alias("ingest_date"), media_type_or_unknown()
        )
        .agg(
            count("*").alias("sightings"),
            percentile_approx("popularity", probabilities, QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
        .withColumns(
            {
                f"p{percentile}": col("quantiles")[index]
                for index, percentile in enumerate(PERCENTILES)
            }
        )
        .drop("quantiles")
    )


def find_heavy_hitters(trending: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return the ids that account for at least `min_share` of a day's rows, with approximate counts.

    Estimates are filtered at 75% of `min_share`. That margin far exceeds the sketch's error, so there are
    no false negatives and no id below half of `min_share` is reported.
    """
    threshold = 0.75 * min_share
    max_candidates = int(1 / threshold) + 1
    sketch_size = max(MAX_TRACKED_IDS, 20 * max_candidates)
    return (
        trending.filter(col("tmdb_id").isNotNull())
        .groupBy(ntz_to_date("ingested_at").alias("ingest_date"))
        .agg(
            expr(f"approx_top_k(tmdb_id, {max_candidates}, {sketch_size})").alias(
                "frequent"
            ),
            count("*").alias("day_rows"),
        )
        .select(
            "ingest_date", inline("frequent").alias("tmdb_id", "sightings"), "day_rows"
        )
        .filter(col("sightings") >= threshold * col("day_rows"))
    )
