"""End-to-end pipeline runs over a read-only data directory. Each run starts from a copy of its archive."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when, zeroifnull

from marquee import schemas
from marquee.concurrency import map_concurrently, run_concurrently
from marquee.functions.dates import ntz_to_date
from marquee.functions.json_fields import parse_object
from marquee.metrics.jobs import build_metrics
from marquee.operators.calendar import collect_dates, is_on_dates, shift_dates
from marquee.plans.compaction import compact, list_data_files
from marquee.plans.daily import run_daily_refresh
from marquee.plans.publishing import publish
from marquee.plans.repair import backfill_gaps
from marquee.plans.withdrawal import delete_titles
from marquee.schemas import METRIC_TABLES, SNAPSHOT, SNAPSHOT_KEY, TableSpec
from marquee.scratch import materialize
from marquee.snapshot.jobs import build_snapshot
from marquee.snapshot.logs import read_logs
from marquee.sources.datasets import read_dataset, read_history
from marquee.sources.landing import Landing
from marquee.sources.replay import replay_landing
from marquee.sources.tables import DatedTable, TableFolder, Written

LANDED_SOURCES = (
    schemas.FEED_PAGES,
    schemas.DETAIL_RESPONSES,
    schemas.BASICS_DUMP,
    schemas.RATINGS_DUMP,
)
RAW_LOGS = (
    schemas.TRENDING_LOG,
    schemas.DETAILS_LOG,
    schemas.BASICS_LOG,
    schemas.RATINGS_LOG,
)

# The column summed as the control total for each published metric table.
CONTROL_COLUMNS = {
    schemas.TRENDING_TRACKER: "popularity",
    schemas.GENRE_PERFORMANCE: "weighted_imdb_rating",
    schemas.NETWORK_SCORECARD: "avg_imdb_rating",
    schemas.CONTENT_VELOCITY: "velocity_score",
    schemas.CATALOG_ENGAGEMENT: "avg_popularity",
}


def _create_scratch_folders(spark: SparkSession) -> tuple[TableFolder, TableFolder]:
    return TableFolder.in_scratch(spark, "working"), TableFolder.in_scratch(
        spark, "published"
    )


def _prepare_daily_run(
    spark: SparkSession, data_dir: str
) -> tuple[Landing, TableFolder, TableFolder]:
    """Set up a populated landing zone, an empty working folder and a published copy of the archive."""
    working, published = _create_scratch_folders(spark)
    landing, _ = run_concurrently(
        spark,
        lambda: replay_landing(spark, data_dir, LANDED_SOURCES),
        lambda: published.dated(SNAPSHOT).merge(read_history(spark, data_dir)),
    )
    return landing, working, published


def _build_from_logs(working: TableFolder, data_dir: str) -> Written:
    logs = read_logs(working.spark, data_dir)
    return build_snapshot(
        working.dated(SNAPSHOT), logs, collect_dates(logs.trending, "ingested_at")
    )


def _read_movement_metrics(tables: TableFolder, days: set[date]) -> DataFrame:
    """Read the trend direction and velocity of every title on `days`."""
    tracker_df = tables.dated(schemas.TRENDING_TRACKER).read(days)
    velocity_df = tables.dated(schemas.CONTENT_VELOCITY).read(days)
    return tracker_df.select(
        *SNAPSHOT_KEY, "popularity_change", "trend_direction"
    ).join(
        velocity_df.select(*SNAPSHOT_KEY, "velocity_score", "velocity_label"),
        list(SNAPSHOT_KEY),
    )


def daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily refresh for each day with landed pulls and return the published titles of those days."""
    landing, working, published = _prepare_daily_run(spark, data_dir)
    days = landing.days(schemas.FEED_PAGES)
    for day in days:
        run_daily_refresh(day, landing, working, published)
    snapshot_df = published.dated(SNAPSHOT).read(days)
    titles_df = snapshot_df.select(
        *SNAPSHOT_KEY, "title", "media_type", "genres", "imdb_rating", "popularity"
    )
    return titles_df.join(
        _read_movement_metrics(published, set(days)), list(SNAPSHOT_KEY)
    )


def resume_daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate failure recovery: stop the last daily run between two metric tables, then rerun it.

    Returns the row count per date of every published dataset.
    """
    landing, working, published = _prepare_daily_run(spark, data_dir)
    days = landing.days(schemas.FEED_PAGES)
    for day in days:
        if day == days[-1]:
            run_daily_refresh(
                day,
                landing,
                working,
                published,
                stop_after=schemas.GENRE_PERFORMANCE.name,
            )
        run_daily_refresh(day, landing, working, published)

    def read_row_dates(spec: TableSpec) -> DataFrame:
        return (
            published.dated(spec)
            .read()
            .select(lit(spec.name).alias("table_name"), "snapshot_date")
        )

    row_dates_df = reduce(
        DataFrame.unionByName, map(read_row_dates, (SNAPSHOT, *METRIC_TABLES))
    )
    return row_dates_df.groupBy("table_name", "snapshot_date").agg(
        count("*").alias("row_count")
    )


def export_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build snapshots from the raw logs, publish them to the archive and return the archive."""
    working, published = _create_scratch_folders(spark)
    run_concurrently(
        spark,
        lambda: published.dated(SNAPSHOT).merge(read_history(spark, data_dir)),
        lambda: _build_from_logs(working, data_dir),
    )
    publish(working, published, [SNAPSHOT])
    return published.dated(SNAPSHOT).read()


def export_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish metrics built from the raw logs over the archive's metrics; return control totals per date."""
    working, published = _create_scratch_folders(spark)
    history_df = read_history(spark, data_dir)

    def build_working() -> None:
        snapshot_result = _build_from_logs(working, data_dir)
        build_metrics(working, working.dated(SNAPSHOT).read(), snapshot_result.dates)

    run_concurrently(
        spark,
        lambda: build_metrics(published, history_df, collect_dates(history_df)),
        build_working,
    )
    publish_results = publish(working, published, METRIC_TABLES)

    def read_control_values(spec: TableSpec) -> DataFrame:
        origin = when(
            is_on_dates("snapshot_date", publish_results[spec.name].dates), "table"
        ).otherwise("archive")
        metric_df = published.dated(spec).read()
        return metric_df.select(
            lit(spec.name).alias("metric"),
            "snapshot_date",
            origin.alias("origin"),
            col(CONTROL_COLUMNS[spec]).alias("value"),
        )

    return (
        reduce(
            DataFrame.unionByName,
            map_concurrently(spark, read_control_values, METRIC_TABLES),
        )
        .groupBy("metric", "snapshot_date", "origin")
        .agg(count("*").alias("row_count"), F.sum("value").alias("value_sum"))
    )


def backfill_missing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill archive gaps from the raw logs; return the rebuilt metrics of each filled day and the day after."""
    working = TableFolder.in_scratch(spark, "working")
    history_df = read_history(spark, data_dir)
    run_concurrently(
        spark,
        lambda: working.dated(SNAPSHOT).merge(history_df),
        lambda: build_metrics(working, history_df, collect_dates(history_df)),
    )
    filled_days = backfill_gaps(working, read_logs(spark, data_dir)).filled
    metrics_df = _read_movement_metrics(
        working, {*filled_days, *shift_dates(filled_days, 1)}
    )
    reason = when(is_on_dates("snapshot_date", filled_days), "filled").otherwise(
        "next_day"
    )
    return metrics_df.select(
        *SNAPSHOT_KEY, reason.alias("reason"), *metrics_df.drop(*SNAPSHOT_KEY).columns
    )


def _compute_control_totals(tables: TableFolder) -> DataFrame:
    """Return the row count (`rows`) and `value_sum` per date for the snapshot and each metric table."""

    def read_control_values(entry: tuple[TableSpec, str]) -> DataFrame:
        spec, column = entry
        df = tables.dated(spec).read()
        return df.selectExpr(
            f"'{spec.name}' AS table_name", "snapshot_date", f"{column} AS value"
        )

    value_dfs = map_concurrently(
        tables.spark,
        read_control_values,
        {SNAPSHOT: "popularity", **CONTROL_COLUMNS}.items(),
    )
    by_date = reduce(DataFrame.unionByName, value_dfs).groupBy(
        "table_name", "snapshot_date"
    )
    return by_date.agg(count("*").alias("rows"), F.sum("value").alias("value_sum"))


def withdraw_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete titles that the feed flags as adult from the published history; return control totals per date."""
    published = TableFolder.in_scratch(spark, "published")
    history_df = read_history(spark, data_dir)
    run_concurrently(
        spark,
        lambda: published.dated(SNAPSHOT).merge(history_df),
        lambda: build_metrics(published, history_df, collect_dates(history_df)),
    )
    join_keys = ["table_name", "snapshot_date"]
    before_df = materialize(
        _compute_control_totals(published).selectExpr(
            *join_keys, "rows AS rows_before"
        ),
        "totals",
    )
    trending_df = read_dataset(spark, data_dir, schemas.TRENDING_LOG)
    delete_titles(
        published,
        trending_df.filter(parse_object(col("raw_json"), "adult boolean")["adult"]),
    )
    return before_df.join(_compute_control_totals(published), join_keys, "left").select(
        *join_keys, "rows_before", zeroifnull("rows").alias("rows_after"), "value_sum"
    )


def _count_files_per_day(table: DatedTable, output_col: str) -> DataFrame:
    return (
        list_data_files(table)
        .groupBy(col("day").alias("ingest_date"))
        .agg(count("*").alias(output_col))
    )


def compact_raw_logs(
    spark: SparkSession, data_dir: str, num_batches: int = 3
) -> DataFrame:
    """Append the four raw logs in batches, compact their closed partitions, and count rows and files per day."""
    working = TableFolder.in_scratch(spark, "working")

    def load_and_compact(log_spec: TableSpec) -> DataFrame:
        table = working.dated(
            schemas.ingest_partitioned_spec(log_spec.name, log_spec.columns)
        )
        for i in range(num_batches):
            batch_df = read_dataset(spark, data_dir, log_spec).filter(
                col("_metadata.row_index") % num_batches == i
            )
            table.append(batch_df.withColumn("ingest_date", ntz_to_date("ingested_at")))
        before_df = materialize(
            _count_files_per_day(table, "files_before"), "file-counts"
        )
        compact(table)
        duplicate_counts_df = table.read().groupBy(*table.spec.columns).count()
        daily_df = duplicate_counts_df.groupBy(
            lit(log_spec.name).alias("table_name"),
            "ingest_date",
            is_on_dates("ingest_date", table.dates()[:-1]).alias("closed"),
        ).agg(F.sum("count").alias("row_count"), count("*").alias("distinct_rows"))
        stats = daily_df.join(before_df, "ingest_date").join(
            _count_files_per_day(table, "files_after"), "ingest_date"
        )
        return stats.select(*daily_df.columns, "files_before", "files_after")

    return reduce(
        DataFrame.unionByName, map_concurrently(spark, load_and_compact, RAW_LOGS)
    )
