"""Date-based DataFrame operators.

A table may hold any number of rows per date, but dates have low cardinality: a century has 36,525.
DataFrames with one row per date are therefore safe to broadcast, and lists of dates are safe to collect.
"""

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    get,
    lag,
    lead,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
)

from marquee.functions.dates import ntz_to_date


def date_range(start: date, end: date) -> list[date]:
    """Return every date from `start` to `end`, inclusive."""
    return [start + timedelta(days=offset) for offset in range((end - start).days + 1)]


def date_span(dates: Collection[date]) -> list[date]:
    """Return every date from the earliest to the latest of `dates`, inclusive."""
    return date_range(min(dates), max(dates)) if dates else []


def shift_dates(dates: Collection[date], offset: int) -> set[date]:
    """Shift each of `dates` by `offset` days."""
    return {day + timedelta(days=offset) for day in dates}


def collect_dates(df: DataFrame, column: str = "snapshot_date") -> list[date]:
    """Collect the distinct dates in a date or timestamp column, in ascending order."""
    return sorted(
        day for (day,) in df.select(ntz_to_date(column)).dropna().distinct().collect()
    )


def _date_literals(dates: Collection[date]) -> str:
    return ", ".join(f"DATE'{day.isoformat()}'" for day in sorted(set(dates)))


def create_date_df(spark: SparkSession, dates: Collection[date]) -> DataFrame:
    """Create a DataFrame with `dates` in a `snapshot_date` column."""
    return spark.sql(
        f"SELECT explode(CAST(array({_date_literals(dates)}) AS array<date>)) AS snapshot_date"
    )


def is_on_dates(column: str, dates: Collection[date]) -> Column:
    """Return whether a date or timestamp column falls on one of `dates`.

    The range predicate is logically redundant, but lets Parquet statistics prune on timestamp columns.
    """
    if not dates:
        return lit(False)
    return expr(
        f"{column} >= DATE'{min(dates)}' AND {column} < DATE'{max(dates)}' + 1"
        f" AND CAST({column} AS DATE) IN ({_date_literals(dates)})"
    )


def filter_by_dates(df: DataFrame, dates: Collection[date]) -> DataFrame:
    """Return the rows whose `snapshot_date` is in `dates`."""
    return df.filter(is_on_dates("snapshot_date", dates))


def filter_by_dates_or_null(
    df: DataFrame, dates: Collection[date], column: str = "snapshot_date"
) -> DataFrame:
    """Return the rows on `dates`, plus rows with a null date, which writers must reject rather than silently drop."""
    return df.filter(is_on_dates(column, dates) | col(column).isNull())


def build_timeline(df: DataFrame, column: str = "snapshot_date") -> DataFrame:
    """Return the distinct dates in `column` with their `previous` and `next` values.

    `position` counts from 1 at the oldest value and `recency` from 1 at the newest.
    """
    sorted_dates = (
        df.select(column).distinct().agg(sort_array(collect_list(column)).alias("all"))
    )
    index = col("index")
    return sorted_dates.select("all", posexplode("all").alias("index", column)).select(
        column,
        (index + 1).alias("position"),
        (size("all") - index).alias("recency"),
        get("all", index - 1).alias("previous"),
        get("all", index + 1).alias("next"),
    )


def get_adjacent_timestamps(df: DataFrame, column: str) -> DataFrame:
    """Return the distinct timestamps in `column` with their `previous` and `next` values.

    Unlike dates, timestamps have unbounded cardinality, so the window is partitioned by day and adjacent days
    are linked through their first and last timestamps.
    """
    timestamps = df.select(column, ntz_to_date(column).alias("day")).dropna().distinct()
    day_bounds = timestamps.groupBy("day").agg(
        F.min(column).alias("first"), F.max(column).alias("last")
    )
    adjacent_bounds = build_timeline(
        day_bounds.select(struct("day", "first", "last").alias("ends")), "ends"
    ).selectExpr("ends.day", "previous.last AS day_before", "next.first AS day_after")
    day_window = Window.partitionBy("day").orderBy(column)
    return timestamps.join(broadcast(adjacent_bounds), "day").select(
        column,
        coalesce(lag(column).over(day_window), "day_before").alias("previous"),
        coalesce(lead(column).over(day_window), "day_after").alias("next"),
    )


def get_latest_dates(df: DataFrame, count: int) -> DataFrame:
    """Return the `count` most recent snapshot dates in `df`; dates without rows are not counted."""
    return (
        df.select("snapshot_date")
        .distinct()
        .orderBy(desc("snapshot_date"))
        .limit(count)
    )


def get_latest_snapshot(df: DataFrame) -> DataFrame:
    """Return the rows on the most recent snapshot date."""
    return df.filter(col("snapshot_date") == df.agg(F.max("snapshot_date")).scalar())


def exclude_dates_in(df: DataFrame, other_df: DataFrame) -> DataFrame:
    """Return the rows whose snapshot date does not appear in `other_df`."""
    excluded_dates = broadcast(other_df.select("snapshot_date").distinct())
    return df.join(excluded_dates, "snapshot_date", "left_anti")


def merge_snapshots(new_df: DataFrame, old_df: DataFrame) -> DataFrame:
    """Union `new_df` with `old_df` on the dates `new_df` lacks. Whole dates are replaced, never individual keys."""
    return new_df.unionByName(exclude_dates_in(old_df, new_df))
