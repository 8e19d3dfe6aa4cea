"""Shared streaming utilities: file sources, checkpointing and idempotent sinks."""

from collections.abc import Callable, Collection
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from marquee.operators.joins import lookup_join
from marquee.operators.latest import latest_per_key
from marquee.schemas import TableSpec
from marquee.sources.tables import DatedTable, TableFolder

# Maximum micro-batch size when processing a backlog.
MAX_BATCH_BYTES = 64 * 1024**3

# How long Spark tracks processed file names. Rows can be of any age, but a file is skipped if its
# modification time is more than this much older than that of the newest file seen.
MAX_FILE_AGE = "90d"

STREAM_INDEX_COLUMN = "stream_no"


def read_file_stream(spark: SparkSession, input_dir: str, spec: TableSpec) -> DataFrame:
    """Stream Parquet files recursively from `<input_dir>/<table>` with an explicit schema."""
    reader = spark.readStream.schema(spec.ddl)
    options = {
        "recursiveFileLookup": "true",
        "maxBytesPerTrigger": str(MAX_BATCH_BYTES),
    }
    return reader.options(**options, maxFileAge=MAX_FILE_AGE).parquet(
        f"{input_dir}/{spec.name}"
    )


def union_streams(*streams: DataFrame) -> DataFrame:
    """Union streams, tagged by index, so that a job has a single sequence of batches and avoids race conditions."""
    indexed_streams = (
        stream.withColumn(STREAM_INDEX_COLUMN, lit(index))
        for index, stream in enumerate(streams)
    )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), indexed_streams
    )


def split_streams(df: DataFrame, count: int) -> list[DataFrame]:
    """Split a union of `count` streams into one DataFrame per source stream."""
    return [df.filter(col(STREAM_INDEX_COLUMN) == index) for index in range(count)]


def build_checkpointed_writer(
    df: DataFrame, tables: TableFolder, name: str
) -> DataStreamWriter:
    """Build a stream writer for `df` that checkpoints to `checkpoints/<name>` in the table folder."""
    return df.writeStream.option(
        "checkpointLocation", f"{tables.path}/checkpoints/{name}"
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Start the query and block until it has processed all available data and stopped."""
    writer.trigger(availableNow=True).start().awaitTermination()


class BatchLog(DatedTable):
    """A log of the rows written by each micro-batch, partitioned by date and then by batch ID.

    After a failure, Spark retries the last batch, which overwrites only its own partitions. A table derived
    from the log, and never from its own previous contents, therefore neither loses nor duplicates rows.
    """

    @classmethod
    def of(cls, tables: TableFolder, spec: TableSpec) -> "BatchLog":
        """Return the batch log for `spec` in `tables`."""
        log_spec = TableSpec(
            spec.name,
            {**spec.columns, "batch_id": "bigint"},
            spec.key,
            spec.date_column,
        )
        return cls(tables.spark, f"{tables.path}/batch_logs/{spec.name}", log_spec)

    def record(self, df: DataFrame, batch_id: int) -> set[date]:
        """Write one batch's rows and return the dates written."""
        with_batch_id = df.withColumn("batch_id", lit(batch_id)).select(
            *self.spec.columns
        )
        return set(
            self._write(self._by_date(with_batch_id), "overwrite", "batch_id").dates
        )

    def brought_by(self, batch_id: int, days: Collection[date]) -> DataFrame:
        """Read the rows that the given batch wrote for `days`."""
        return self.read(days).filter(col("batch_id") == batch_id)

    def current(
        self,
        days: Collection[date] | None = None,
        before_batch: int | None = None,
        only: DataFrame | None = None,
    ) -> DataFrame:
        """Return the latest row per key for `days`, optionally limited to batches before `before_batch`.

        `only` holds a subset of the key columns and filters the rows with a semi-join before they are ranked.
        """
        df = self.read(days)
        if before_batch is not None:
            df = df.filter(col("batch_id") < before_batch)
        if only is not None:
            df = lookup_join(df, only, only.columns, "left_semi")
        return latest_per_key(df, self.spec.key, ["batch_id"]).drop("batch_id")


def make_upsert_sink(
    tables: TableFolder, spec: TableSpec
) -> Callable[[DataFrame, int], None]:
    """Create a `foreachBatch` sink that upserts aggregates by key, rewriting only the affected date partitions."""
    log = BatchLog.of(tables, spec)
    table = tables.dated(spec)

    def upsert(changes: DataFrame, batch_id: int) -> None:
        # Spark does not rebalance a stateful batch, so repartition to write each date's few aggregates to one file.
        days = log.record(changes.repartition(spec.date_column), batch_id)
        if days:
            table.replace(log.current(days), days)

    return upsert
