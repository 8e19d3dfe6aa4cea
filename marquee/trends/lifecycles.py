"""Per-title lifecycle analyses.

A title has one row per date, so window partition size is bounded by the number of dates. Each function needs
one shuffle by title, and its later aggregations reuse that partitioning.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    datediff,
    element_at,
    flatten,
    inline,
    lag,
    last,
    lead,
    lit,
    nullif,
    row_number,
    sequence,
    size,
    sort_array,
    stddev_samp,
    struct,
    try_divide,
    unix_date,
    when,
    year,
)

from marquee.metrics.scorecards import FIRST_RELEASE_YEAR
from marquee.operators.calendar import build_timeline
from marquee.operators.ranking import rank_within
from marquee.schemas import SNAPSHOT_KEY

# Titles at least this many years old are back catalog.
CATALOG_MIN_AGE_YEARS = 10

# Weight of the previous smoothed value after one day.
DAILY_DECAY_FACTOR = 0.7
SMOOTHING_BLOCK_SIZE = 32


def build_title_window() -> WindowSpec:
    """Return a window partitioned by title and ordered by snapshot date."""
    return Window.partitionBy("tmdb_id").orderBy("snapshot_date")


def find_streaks(snapshots: DataFrame) -> DataFrame:
    """Find each title's runs of consecutive snapshots (gaps and islands). Dates with no snapshot are not gaps."""
    dates_df = broadcast(
        build_timeline(snapshots).select("snapshot_date", "position", "recency")
    )
    return (
        snapshots.join(dates_df, "snapshot_date")
        .withColumn("missed", col("position") - row_number().over(build_title_window()))
        .groupBy("tmdb_id", "missed")
        .agg(
            F.min("snapshot_date").alias("start_date"),
            F.max("snapshot_date").alias("end_date"),
            count("*").alias("snapshot_count"),
            F.max("popularity").alias("peak_popularity"),
            (F.min("recency") == 1).alias("ongoing"),
        )
        .drop("missed")
    )


def summarize_lifecycles(snapshots: DataFrame) -> DataFrame:
    """Return each title's first and last date, peak, best daily rank and days from peak to half popularity."""
    popularity = col("popularity")
    snapshot_date = col("snapshot_date")
    popularity_df = snapshots.select(*SNAPSHOT_KEY, "popularity")
    ranked_df = rank_within(popularity_df, ["snapshot_date"], "popularity").unionByName(
        popularity_df.filter(popularity.isNull()), allowMissingColumns=True
    )
    peak_window = Window.partitionBy("tmdb_id").orderBy(
        popularity.desc_nulls_last(), snapshot_date
    )
    peak_columns = {
        "peak_popularity": F.first(popularity).over(peak_window),
        "peak_date": F.first(when(popularity.isNotNull(), snapshot_date)).over(
            peak_window
        ),
    }
    has_halved = (snapshot_date > col("peak_date")) & (
        popularity <= col("peak_popularity") / 2
    )
    return (
        ranked_df.withColumns(peak_columns)
        .groupBy("tmdb_id")
        .agg(
            F.min(snapshot_date).alias("first_date"),
            F.max(snapshot_date).alias("last_date"),
            count("*").alias("days_trending"),
            F.max("peak_popularity").alias("peak_popularity"),
            F.max("peak_date").alias("peak_date"),
            F.min("rank").alias("best_rank"),
            F.min(when(has_halved, datediff(snapshot_date, "peak_date"))).alias(
                "days_to_half"
            ),
        )
    )


def build_title_versions(snapshots: DataFrame) -> DataFrame:
    """Build an SCD Type 2 dimension that tracks changes to each title's name, genres and networks.

    Empty genre and network lists are forward-filled, so a day without details does not start a new version.
    """
    cumulative_window = build_title_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    forward_filled = {
        name: coalesce(
            last(nullif(name, lit("")), ignorenulls=True).over(cumulative_window),
            lit(""),
        )
        for name in ("genres", "networks")
    }
    tracked_attributes = struct("title", "genres", "networks")
    version_starts_df = (
        snapshots.select(*SNAPSHOT_KEY, "title", "genres", "networks")
        .withColumns(
            {**forward_filled, "row_no": row_number().over(build_title_window())}
        )
        .withColumn("row_total", count("*").over(Window.partitionBy("tmdb_id")))
        .withColumn(
            "starts",
            ~tracked_attributes.eqNullSafe(
                lag(tracked_attributes).over(build_title_window())
            ),
        )
        .filter("starts")
    )
    next_start_row = coalesce(
        lead("row_no").over(build_title_window()), col("row_total") + 1
    )
    return version_starts_df.select(
        "tmdb_id",
        row_number().over(build_title_window()).alias("version_no"),
        "title",
        "genres",
        "networks",
        col("snapshot_date").alias("valid_from"),
        lead("snapshot_date").over(build_title_window()).alias("valid_to"),
        (next_start_row - col("row_no")).alias("snapshot_count"),
    )


def detect_spikes(
    snapshots: DataFrame,
    lookback_days: int = 7,
    min_periods: int = 4,
    threshold: float = 3.0,
) -> DataFrame:
    """Return rows whose absolute popularity z-score against the title's prior `lookback_days` is at least `threshold`."""
    baseline_window = (
        Window.partitionBy("tmdb_id").orderBy("day_no").rangeBetween(-lookback_days, -1)
    )
    popularity = col("popularity")
    baselines_df = (
        snapshots.filter(popularity.isNotNull())
        .withColumn("day_no", unix_date("snapshot_date"))
        .select(
            *SNAPSHOT_KEY,
            popularity,
            count("*").over(baseline_window).alias("baseline_days"),
            avg(popularity).over(baseline_window).alias("baseline_mean"),
            stddev_samp(popularity).over(baseline_window).alias("spread"),
        )
    )
    return (
        baselines_df.withColumn(
            "z_score", try_divide(popularity - col("baseline_mean"), "spread")
        )
        .filter((col("baseline_days") >= min_periods) & (F.abs("z_score") >= threshold))
        .drop("spread")
    )


def detect_resurgences(snapshots: DataFrame, min_days_away: int = 7) -> DataFrame:
    """Find back-catalog titles that re-enter the chart after at least `min_days_away` days, and flag new peaks."""
    preceding_window = build_title_window().rowsBetween(Window.unboundedPreceding, -1)
    is_catalog = col("release_year").between(
        FIRST_RELEASE_YEAR, year("snapshot_date") - CATALOG_MIN_AGE_YEARS
    )
    return (
        snapshots.select(
            *SNAPSHOT_KEY,
            "title",
            "release_year",
            "popularity",
            (
                datediff("snapshot_date", F.max("snapshot_date").over(preceding_window))
                - 1
            ).alias("days_away"),
            F.max("popularity").over(preceding_window).alias("earlier_peak"),
        )
        .filter(is_catalog & (col("days_away") >= min_days_away))
        .withColumn(
            "new_peak", coalesce(col("popularity") > col("earlier_peak"), lit(False))
        )
    )


def smoothed(
    snapshots: DataFrame, decay_factor: float = DAILY_DECAY_FACTOR
) -> DataFrame:
    """Compute an exponentially weighted moving average of popularity. Decay also applies to days off the chart.

    Appending to an array copies it, so each title's observations are processed in small blocks, each
    seeded with the last value of the previous block.
    """

    def append_smoothed_value(acc: Column, observation: Column) -> Column:
        previous = element_at(acc, -1)
        weight = F.pow(
            lit(decay_factor),
            datediff(observation["snapshot_date"], previous["snapshot_date"]),
        )
        value = observation["popularity"] + weight * (
            previous["smoothed"] - observation["popularity"]
        )
        return array_append(acc, observation.withField("smoothed", value))

    def append_smoothed_block(acc: Column, start: Column) -> Column:
        seed = F.slice(element_at(acc, -1), -1, 1)
        block = aggregate(
            F.slice("readings", start + 1, SMOOTHING_BLOCK_SIZE),
            seed,
            append_smoothed_value,
        )
        return array_append(acc, F.slice(block, 2, SMOOTHING_BLOCK_SIZE))

    first = col("readings")[0]
    block_starts = sequence(lit(1), size("readings"), lit(SMOOTHING_BLOCK_SIZE))
    blocks = aggregate(
        block_starts,
        array(array(first.withField("smoothed", first["popularity"]))),
        append_smoothed_block,
    )
    return (
        snapshots.filter(col("popularity").isNotNull())
        .groupBy("tmdb_id")
        .agg(
            sort_array(collect_list(struct("snapshot_date", "popularity"))).alias(
                "readings"
            )
        )
        .select("tmdb_id", inline(flatten(blocks)))
        .select(*SNAPSHOT_KEY, "popularity", "smoothed")
    )
