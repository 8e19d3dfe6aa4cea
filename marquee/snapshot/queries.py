"""Run the snapshot jobs against a read-only data directory, writing to new tables in scratch space."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, when

from marquee.operators.calendar import (
    create_date_df,
    collect_dates,
    is_on_dates,
    date_span,
)
from marquee.schemas import SNAPSHOT, TITLE_HISTORY
from marquee.snapshot import jobs
from marquee.snapshot.logs import read_logs
from marquee.sources.datasets import dataset_path, read_history
from marquee.sources.tables import TableFolder


def silver_titles(
    spark: SparkSession, data_dir: str, days: Collection[date] | None = None
) -> DataFrame:
    """Build the snapshot for `days` (default: every day in the raw logs) and return the stored rows."""
    logs = read_logs(spark, data_dir, days)
    table = TableFolder.in_scratch(spark, "working").dated(SNAPSHOT)
    jobs.build_snapshot(
        table,
        logs,
        collect_dates(logs.trending, "ingested_at") if days is None else days,
    )
    return table.read()


def restore_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare a rerun of the latest archived date: build earlier dates from the logs and restore the rest.

    Returns the working table with an `origin` column identifying the source of each row.
    """
    logs = read_logs(spark, data_dir)
    run_date = max(collect_dates(read_history(spark, data_dir)), default=None)
    prior_days = [
        day
        for day in collect_dates(logs.trending, "ingested_at")
        if run_date is None or day < run_date
    ]
    table = TableFolder.in_scratch(spark, "working").dated(SNAPSHOT)
    jobs.build_snapshot(table, logs, prior_days)
    restore_result = jobs.restore_history(
        table, dataset_path(data_dir, TITLE_HISTORY), run_date
    )
    origin = when(
        is_on_dates("snapshot_date", restore_result.dates), "archive"
    ).otherwise("table")
    return table.read().withColumn("origin", origin)


def replace_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the logs' full date range in a copy of the archive and return before/after metrics per date."""
    logs = read_logs(spark, data_dir)
    history_df = read_history(spark, data_dir)
    days = date_span(collect_dates(logs.trending, "ingested_at"))
    table = TableFolder.in_scratch(spark, "working").dated(SNAPSHOT)
    table.merge(history_df)
    jobs.build_snapshot(table, logs, days)

    before_df = history_df.select("snapshot_date", lit(1).alias("before"))
    after_df = table.read().select("snapshot_date", lit(1).alias("after"), "popularity")
    return (
        before_df.unionByName(after_df, allowMissingColumns=True)
        .unionByName(create_date_df(spark, days), allowMissingColumns=True)
        .groupBy("snapshot_date")
        .agg(
            is_on_dates("snapshot_date", days).alias("rebuilt"),
            count("before").alias("rows_before"),
            count("after").alias("rows_after"),
            F.sum("popularity").alias("popularity_sum"),
        )
    )
