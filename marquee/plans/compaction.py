"""Compaction of the small files that repeated appends leave in a raw table.

Each run uses a staging directory inside the table, which Parquet readers ignore:

    _compactions/run=3/sources     manifest of the files to replace
    _compactions/run=3/new         compacted files, staged until they are moved into the table
    _compactions/run=3/replaced    original files, kept until a retention policy expires them

Only files in the manifest are replaced, so concurrent appends to any partition are safe. Once the new files are
validated, a `checked` marker is written and the run is always committed, by the next run if necessary. During
the commit, readers may miss rows in the affected partitions but never see duplicates.
"""

import logging
from collections.abc import Collection
from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Observation, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    isnull,
    pmod,
    regexp_extract,
    size,
    struct,
    substring_index,
    xxhash64,
)

from marquee.operators.calendar import is_on_dates
from marquee.sources import folders
from marquee.sources.tables import DatedTable

log = logging.getLogger(__name__)

MIN_FILE_BYTES = 64 * 1024**2

_FILES = "day date, name string, bytes bigint"


class CompactionError(RuntimeError):
    """Raised when a partition's compacted files do not contain the same rows as its source files."""


def list_data_files(table: DatedTable) -> DataFrame:
    """Return the `day`, `name` and `bytes` of each data file in the table without opening any file."""
    if not table.dates():
        return table.spark.createDataFrame([], _FILES)
    return table.spark.read.load(table.path, "binaryFile").select(
        regexp_extract("path", "=([^/]+)/[^/]+$", 1).cast("date").alias("day"),
        substring_index("path", "/", -1).alias("name"),
        col("length").alias("bytes"),
    )


def _count_and_hash(columns: Collection[str]) -> tuple[Column, Column]:
    row_hash = xxhash64(*columns, *(isnull(name) for name in columns)).cast(
        "decimal(38, 0)"
    )
    return count("*").alias("rows"), F.sum(row_hash).alias("hashes")


def _fingerprints(rows: DataFrame, day: str) -> set[Row]:
    """Return the row count (`rows`) and checksum (`hashes`) of each date partition."""
    return set(rows.groupBy(day).agg(*_count_and_hash(rows.columns)).collect())


def _fingerprints_match(fingerprints: set[Row], observation: Observation) -> bool:
    """Check that the fingerprints sum to the observed totals. Hashes include the date, so misplaced rows are caught."""
    totals = {
        name: sum(int(fingerprint[name]) for fingerprint in fingerprints)
        for name in ("rows", "hashes")
    }
    # Spark drops an observation that saw no rows.
    return bool(fingerprints) and totals == observation.get


def _stage_compaction(
    table: DatedTable,
    run_dir: str,
    source_files: list[Row],
    file_counts: dict[date, int],
) -> None:
    """Rewrite `source_files` into the staging directory, validate the output and write the `checked` marker."""
    spark = table.spark
    date_col = table.spec.date_column
    spark.createDataFrame(source_files, _FILES).coalesce(1).write.parquet(
        f"{run_dir}/sources"
    )
    paths = [f"{table.path}/{date_col}={row.day}/{row.name}" for row in source_files]
    # The same scan feeds both the rewrite and its validation, so it must not skip corrupt or missing files.
    reader = spark.read.options(
        basePath=table.path, ignoreCorruptFiles=False, ignoreMissingFiles=False
    )
    source_df = reader.schema(table.spec.ddl).parquet(*paths)
    observation = Observation()

    file_offsets = accumulate(file_counts.values(), initial=0)
    layout = [
        (*entry, offset) for entry, offset in zip(file_counts.items(), file_offsets)
    ]
    joined_df = (
        source_df.withColumn(
            "_lot", xxhash64("_metadata.file_name", "_metadata.row_index")
        )
        .observe(observation, *_count_and_hash(table.spec.columns))
        .join(
            broadcast(
                spark.createDataFrame(
                    layout, f"{date_col} date, _files int, _first int"
                )
            ),
            date_col,
        )
    )
    partition_id = (col("_first") + pmod("_lot", "_files")).cast("int")
    repartitioned_df = joined_df.repartitionById(
        sum(file_counts.values()), partition_id
    ).select(*table.spec.columns)
    repartitioned_df.write.partitionBy(date_col).option("maxRecordsPerFile", 0).parquet(
        f"{run_dir}/new"
    )

    actual = _fingerprints(
        DatedTable(spark, f"{run_dir}/new", table.spec).read(), date_col
    )
    # Retried tasks are double-counted in the observation, so confirm a mismatch against the source files.
    if not _fingerprints_match(actual, observation) and actual != _fingerprints(
        source_df.select(*table.spec.columns), date_col
    ):
        raise CompactionError(
            f"{run_dir} differs from the files it was made from; the table is unchanged"
        )
    folders.make_folder(spark, f"{run_dir}/checked")


def _commit_compaction(
    table: DatedTable, run_dir: str, source_files: list[Row]
) -> None:
    """Swap a validated run's source files for its compacted files, skipping any that were already moved."""
    spark = table.spark
    date_col = table.spec.date_column
    for row in source_files:
        relative_path = f"{date_col}={row.day}/{row.name}"
        if folders.exists(spark, f"{table.path}/{relative_path}"):
            folders.move(
                spark,
                f"{table.path}/{relative_path}",
                f"{run_dir}/replaced/{relative_path}",
            )
    for row in list_data_files(
        DatedTable(spark, f"{run_dir}/new", table.spec)
    ).collect():
        relative_path = f"{date_col}={row.day}/{row.name}"
        folders.move(
            spark, f"{run_dir}/new/{relative_path}", f"{table.path}/{relative_path}"
        )
    folders.make_folder(spark, f"{run_dir}/finished")


def _find_fragmented_days(
    files_df: DataFrame, closed_days: Collection[date], min_file_bytes: int
) -> list[Row]:
    """Return each closed `day` with too many `files`, and its target count (`wanted`) at twice `min_file_bytes`."""
    by_day = files_df.filter(is_on_dates("day", closed_days)).groupBy("day")
    sizes_df = by_day.agg(
        collect_list(struct(*files_df.columns)).alias("files"),
        F.sum("bytes").alias("bytes"),
    )
    max_files = col("bytes") / min_file_bytes
    fragmented_df = sizes_df.filter(size("files") > ceil(max_files))
    return fragmented_df.select(
        "day", "files", ceil(max_files / 2).alias("wanted")
    ).collect()


def compact(table: DatedTable, min_file_bytes: int = MIN_FILE_BYTES) -> list[date]:
    """Compact all but the latest partition to at most one file per `min_file_bytes`; return the rewritten dates.

    Partitions that are already compact are skipped. Only one compaction may run on a table at a time.
    """
    spark = table.spark
    root = f"{table.path}/_compactions"
    run_ids = [
        int(value) for value in folders.list_partition_values(spark, root, "run")
    ]
    for run_dir in (f"{root}/run={run_id}" for run_id in run_ids):
        if folders.exists(spark, f"{run_dir}/checked") and not folders.exists(
            spark, f"{run_dir}/finished"
        ):
            _commit_compaction(
                table, run_dir, spark.read.parquet(f"{run_dir}/sources").collect()
            )

    rewritten_days, run_id, pending_days = (
        set(),
        max(run_ids, default=0),
        table.dates()[:-1],
    )
    while pending_days and (
        fragmented := _find_fragmented_days(
            list_data_files(table), pending_days, min_file_bytes
        )
    ):
        run_id += 1
        source_files = [file for row in fragmented for file in row.files]
        _stage_compaction(
            table,
            f"{root}/run={run_id}",
            source_files,
            {row.day: row.wanted for row in fragmented},
        )
        _commit_compaction(table, f"{root}/run={run_id}", source_files)
        rewritten_days.update(row.day for row in fragmented)
        # Larger files compress better, so a partition with several output files may shrink enough for another pass.
        pending_days = [row.day for row in fragmented if row.wanted > 1]
    log.info("%s: compacted %d days", table.path, len(rewritten_days))
    return sorted(rewritten_days)
