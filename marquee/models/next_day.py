"""Next-day models for trending titles: a popularity forecast and the probability of leaving the chart.

Both models train on the dates before a cutoff and score the rest, so their output is a backtest whose last
date is the live forecast. Features use no data after their row's date, which prevents look-ahead leakage.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    date_add,
    datediff,
    exp,
    floor,
    greatest,
    last,
    lead,
    log,
    log1p,
    try_divide,
    when,
)

from marquee.models.regression import clamp, with_prediction
from marquee.operators.calendar import (
    collect_dates,
    is_on_dates,
    filter_by_dates,
    shift_dates,
)
from marquee.schemas import SNAPSHOT_KEY
from marquee.trends.lifecycles import build_title_window

NUM_SCORED_DATES = 7

# `step` is the change in log popularity per day. It is null when observations are more than this many days apart.
MAX_LAG_DAYS = 3

# Clipping range for daily changes. Values outside it are outliers from external events and would bias the fit.
TYPICAL_CHANGE_RANGE = (-0.6, 0.25)

# The chart cutoff (`foot`) is this quantile of each day's log popularity.
CUTOFF_QUANTILE = 0.02


def _compute_chart_cutoff(log_popularity_df: DataFrame) -> DataFrame:
    """Compute each date's chart cutoff (`foot`) from a histogram with 1% bins, so the result is deterministic."""
    date_window = Window.partitionBy("snapshot_date")
    cumulative_share = F.sum("count").over(date_window.orderBy("bin")) / F.sum(
        "count"
    ).over(date_window)
    return (
        log_popularity_df.dropna(subset="level")
        .groupBy("snapshot_date", floor(col("level") * 100).alias("bin"))
        .count()
        .withColumn("share", cumulative_share)
        .filter(col("share") >= CUTOFF_QUANTILE)
        .groupBy("snapshot_date")
        .agg((F.min("bin") / 100).alias("foot"))
    )


def _build_trajectories(snapshots: DataFrame) -> DataFrame:
    """Compute each row's recent changes, distance from the chart cutoff and its peak, age and next-day outcomes."""
    day = col("snapshot_date")
    log_popularity = col("level")
    title_window = build_title_window()
    prior_rows = title_window.rowsBetween(Window.unboundedPreceding, -1)
    log_popularity_df = snapshots.select(
        *SNAPSHOT_KEY, "popularity", log("popularity").alias("level")
    )
    gap_days = datediff(
        day, F.max(when(log_popularity.isNotNull(), day)).over(prior_rows)
    )
    prev_log_popularity = last(log_popularity, ignorenulls=True).over(prior_rows)
    has_next_day = lead(day).over(title_window).eqNullSafe(date_add(day, 1))
    return (
        log_popularity_df.join(
            broadcast(_compute_chart_cutoff(log_popularity_df)), "snapshot_date", "left"
        )
        .withColumns(
            {
                "step": when(
                    gap_days <= MAX_LAG_DAYS,
                    try_divide(log_popularity - prev_log_popularity, gap_days),
                ),
                "margin": coalesce(log_popularity, prev_log_popularity) - col("foot"),
                "below_peak": greatest(
                    F.max(log_popularity).over(prior_rows), log_popularity
                )
                - log_popularity,
                "age": datediff(day, F.min(day).over(prior_rows)),
                "stays": has_next_day,
                "actual_popularity": when(
                    has_next_day, lead("popularity").over(title_window)
                ),
            }
        )
        .withColumns(
            {f"step_{lag}": F.lag("step", lag).over(title_window) for lag in (1, 2)}
        )
    )


def _features() -> list[Column]:
    latest_change = col("step")
    margin = col("margin")
    changes = [
        latest_change,
        *(when(latest_change.isNotNull(), col(f"step_{lag}")) for lag in (1, 2)),
    ]
    return [
        *(F.weekday("snapshot_date") == weekday for weekday in range(6)),
        *(clamp(change, *TYPICAL_CHANGE_RANGE) for change in changes),
        *(clamp(change - TYPICAL_CHANGE_RANGE[1], 0.0, 2.0) for change in changes),
        *(change.isNull() for change in changes),
        *(clamp(margin, -0.25, upper_bound) for upper_bound in (0.25, 0.5, 3.0)),
        margin.isNull(),
        clamp(col("below_peak"), 0.0, 3.0),
        log1p("age"),
    ]


def _split_dates(snapshots: DataFrame) -> tuple[set[date], list[date], set[date]]:
    """Return the training dates, the scoring dates and the labelled dates (those with a next-day snapshot).

    A date is used for training only if its next-day outcome also precedes the first scoring date.
    """
    dates = collect_dates(snapshots)
    return (
        shift_dates(dates[:-NUM_SCORED_DATES], -1),
        dates[-NUM_SCORED_DATES:],
        shift_dates(dates, -1),
    )


def forecast_popularity(snapshots: DataFrame) -> DataFrame:
    """Forecast next-day popularity for the latest dates, including the actual value where known."""
    training_dates, scoring_dates, _ = _split_dates(snapshots)
    next_day_change = clamp(
        log("actual_popularity") - col("level"), *TYPICAL_CHANGE_RANGE
    )
    predictions = with_prediction(
        _build_trajectories(snapshots).filter(col("popularity") > 0),
        [*SNAPSHOT_KEY, "popularity", "actual_popularity"],
        _features(),
        when(is_on_dates("snapshot_date", training_dates), next_day_change),
        family="gaussian",
        untrained=0.0,
    )
    forecast = col("popularity") * exp(clamp(col("prediction"), *TYPICAL_CHANGE_RANGE))
    return filter_by_dates(predictions, scoring_dates).select(
        *SNAPSHOT_KEY,
        "popularity",
        forecast.alias("predicted_popularity"),
        "actual_popularity",
    )


def predict_exit_probabilities(snapshots: DataFrame) -> DataFrame:
    """Predict the probability of a next-day chart exit for the latest dates, including the outcome where known."""
    training_dates, scoring_dates, labelled_dates = _split_dates(snapshots)
    exited = when(is_on_dates("snapshot_date", labelled_dates), ~col("stays"))
    predictions = with_prediction(
        _build_trajectories(snapshots).withColumn("exited", exited),
        [*SNAPSHOT_KEY, "exited"],
        _features(),
        when(is_on_dates("snapshot_date", training_dates), col("exited")),
        family="binomial",
        untrained=0.5,
    )
    probability = col("prediction").alias("exit_probability")
    return filter_by_dates(predictions, scoring_dates).select(
        *SNAPSHOT_KEY, probability, "exited"
    )
