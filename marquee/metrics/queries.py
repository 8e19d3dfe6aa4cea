"""Entry points that run the metric jobs on the snapshot history in a data directory.

Each builds `days` (by default, every date in the history) into a new scratch table and returns the stored rows.
"""

from collections.abc import Collection
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from marquee.concurrency import map_concurrently
from marquee.metrics import jobs
from marquee.metrics.jobs import Metric
from marquee.operators.calendar import create_date_df, collect_dates
from marquee.schemas import METRIC_TABLES, TableSpec
from marquee.sources.datasets import read_history
from marquee.sources.tables import TableFolder

Days = Collection[date] | None


def _build_and_read_metric(
    spark: SparkSession, data_dir: str, metric: Metric, days: Days
) -> DataFrame:
    history = read_history(spark, data_dir)
    tables = TableFolder.in_scratch(spark, "working")
    jobs.build_metric(
        tables, metric, history, collect_dates(history) if days is None else days
    )
    return tables.dated(metric.table).read()


def trending_tracker(
    spark: SparkSession, data_dir: str, days: Days = None
) -> DataFrame:
    """Return each title's daily popularity and whether it is new, rising, falling or stable."""
    return _build_and_read_metric(spark, data_dir, jobs.TRACKER, days)


def genre_performance(
    spark: SparkSession, data_dir: str, days: Days = None
) -> DataFrame:
    """Return each genre's daily vote-weighted rating and mean popularity."""
    return _build_and_read_metric(spark, data_dir, jobs.GENRES, days)


def network_scorecard(
    spark: SparkSession, data_dir: str, days: Days = None
) -> DataFrame:
    """Return each TV network's daily mean rating and mean popularity."""
    return _build_and_read_metric(spark, data_dir, jobs.NETWORKS, days)


def content_velocity(
    spark: SparkSession, data_dir: str, days: Days = None
) -> DataFrame:
    """Return each title's daily popularity change, scaled from 0 to 100 and labelled from fading to breakout."""
    return _build_and_read_metric(spark, data_dir, jobs.VELOCITY, days)


def catalog_engagement(
    spark: SparkSession, data_dir: str, days: Days = None
) -> DataFrame:
    """Return the daily title count, mean popularity and mean rating by release decade and media type."""
    return _build_and_read_metric(spark, data_dir, jobs.CATALOG, days)


def gold_summary(spark: SparkSession, data_dir: str, days: Days = None) -> DataFrame:
    """Build all five metric tables and return row counts per table and date, including zero counts."""
    history = read_history(spark, data_dir)
    days = collect_dates(history) if days is None else days
    tables = TableFolder.in_scratch(spark, "working")
    jobs.build_metrics(tables, history, days)
    zero_counts = create_date_df(spark, days).withColumn("stored", lit(0))

    def build_count_rows(spec: TableSpec) -> DataFrame:
        stored_rows = (
            tables.dated(spec).read().select("snapshot_date", lit(1).alias("stored"))
        )
        return stored_rows.unionByName(zero_counts).withColumn("metric", lit(spec.name))

    count_rows = reduce(
        DataFrame.unionByName, map_concurrently(spark, build_count_rows, METRIC_TABLES)
    )
    return count_rows.groupBy("snapshot_date", "metric").agg(
        F.sum("stored").alias("row_count")
    )
