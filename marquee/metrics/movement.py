"""Day-over-day popularity metrics, with one row per title and day."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, date_sub, lag, when

from marquee.functions import scoring
from marquee.schemas import CONTENT_VELOCITY, TRENDING_TRACKER
from marquee.scratch import materialize


def with_daily_change(snapshots: DataFrame) -> DataFrame:
    """Add `previous_popularity`, `popularity_change` and `trend_direction`.

    Only the row exactly one calendar day earlier counts as previous. This takes one shuffle by title. Each title
    has one row per date, so window partition size is bounded by the number of dates.
    """
    title_window = Window.partitionBy("tmdb_id").orderBy("snapshot_date")
    has_previous_day = lag("snapshot_date").over(title_window) == date_sub(
        "snapshot_date", 1
    )
    current = col("popularity")
    previous = col("previous_popularity")
    lagged = snapshots.withColumn(
        "previous_popularity", when(has_previous_day, lag(current).over(title_window))
    )
    return lagged.withColumns(
        {
            "popularity_change": scoring.popularity_change(current, previous),
            "trend_direction": scoring.trend_direction(current, previous),
        }
    )


def with_change_bounds(changes: DataFrame) -> DataFrame:
    """Add the daily minimum and maximum of `popularity_change` as `lowest_change` and `highest_change`.

    A window partitioned by date would put a whole day in one task. The aggregated bounds have one row per date,
    so they are safe to broadcast.
    """
    bounds = changes.groupBy("snapshot_date").agg(
        F.min("popularity_change").alias("lowest_change"),
        F.max("popularity_change").alias("highest_change"),
    )
    return changes.join(broadcast(bounds), "snapshot_date", "left")


def with_velocity(changes: DataFrame) -> DataFrame:
    """Add `velocity_score` and `velocity_label` based on `popularity_change`. The input must contain complete days."""
    score = scoring.minmax_score(
        col("popularity_change"), col("lowest_change"), col("highest_change")
    )
    return (
        with_change_bounds(changes)
        .withColumn("velocity_score", score)
        .withColumn(
            "velocity_label",
            scoring.velocity_label(col("velocity_score"), col("popularity")),
        )
        .drop("lowest_change", "highest_change")
    )


def trending_tracker(snapshots: DataFrame) -> DataFrame:
    """Compute each title's popularity, day-over-day change and trend direction."""
    return with_daily_change(snapshots).select(*TRENDING_TRACKER.columns)


def content_velocity(snapshots: DataFrame) -> DataFrame:
    """Min-max scale each title's popularity change, from 0 (the day's biggest loss) to 100 (its biggest gain).

    The changes are materialized so that computing the bounds scans two columns instead of repeating the shuffle.
    """
    return with_velocity(materialize(trending_tracker(snapshots), "changes")).select(
        *CONTENT_VELOCITY.columns
    )
