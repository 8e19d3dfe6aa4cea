"""Jobs that build the snapshot table and restore it from the archive."""

import logging
from collections.abc import Collection
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from marquee.operators.calendar import is_on_dates
from marquee.schemas import SNAPSHOT
from marquee.snapshot.titles import RawLogs, conform_titles
from marquee.sources import folders
from marquee.sources.datasets import conform_to_spec, create_empty_df
from marquee.sources.tables import DatedTable, Written

log = logging.getLogger(__name__)

NO_FILES_ERROR_CLASS = "UNABLE_TO_INFER_SCHEMA"


def build_snapshot(table: DatedTable, logs: RawLogs, days: Collection[date]) -> Written:
    """Idempotently rebuild the snapshot partitions for `days`. Days with no trending records end up empty."""
    date_filter = is_on_dates("ingested_at", days)
    filtered_logs = logs._replace(
        trending=logs.trending.filter(date_filter),
        details=logs.details.filter(date_filter),
    )
    write_result = table.replace(conform_titles(filtered_logs), days)
    for day in sorted(set(days) - set(write_result.dates)):
        log.warning("no usable trending rows on %s; its snapshot is empty", day)
    return write_result


def _read_archive(
    spark: SparkSession, path: str, partitions: Collection[str]
) -> DataFrame:
    """Read the given archive partitions, or the whole archive if none are given, with the snapshot schema."""
    reader = spark.read.option("mergeSchema", "true")
    paths = [f"{path}/snapshot_date={value}" for value in sorted(partitions)]
    try:
        archive_df = (
            reader.option("basePath", path).parquet(*paths)
            if paths
            else reader.parquet(path)
        )
    except AnalysisException as error:
        if error.getCondition() == NO_FILES_ERROR_CLASS:
            return create_empty_df(spark, SNAPSHOT)
        raise
    return conform_to_spec(archive_df, SNAPSHOT)


def restore_history(
    table: DatedTable,
    archive_path: str,
    run_date: date | None = None,
    include_dates: Collection[date] | None = None,
) -> Written:
    """Restore archived dates that are missing from the working table, excluding `run_date`, which will be rebuilt.

    If `include_dates` is given, only those dates are considered. The archive can be any Parquet file or
    directory with the snapshot columns; a missing archive is treated as a first run. Each date is
    restored atomically, so retrying after a failure restores the remaining dates.
    """
    if not folders.exists(table.spark, archive_path):
        log.info("no archive at %s; this is a first run", archive_path)
        return Written()
    excluded_dates = {*table.dates(), run_date} - {None}
    archive_partitions = set(
        folders.list_partition_values(table.spark, archive_path, "snapshot_date")
    )
    partitions_to_restore = archive_partitions - set(map(str, excluded_dates))
    date_filter = ~is_on_dates("snapshot_date", excluded_dates)
    if include_dates is not None:
        partitions_to_restore &= set(map(str, include_dates))
        date_filter &= is_on_dates("snapshot_date", include_dates)
    if archive_partitions and not partitions_to_restore:
        return Written()
    archive_df = _read_archive(table.spark, archive_path, partitions_to_restore).filter(
        date_filter
    )
    write_result = table.merge(archive_df, partitioned=bool(archive_partitions))
    log.info(
        "restored %d rows on %d dates from %s",
        write_result.rows,
        len(write_result.dates),
        archive_path,
    )
    return write_result
