"""Parquet tables managed by this library.

Tables are plain Parquet directories that any engine can read. All changes use Spark's built-in append and
overwrite modes, so a write is retried after executor loss and a failed write leaves the table unchanged.
"""

import logging
import secrets
from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import collect_set, count

from marquee.operators.calendar import filter_by_dates_or_null
from marquee.operators.keys import require_valid_keys, valid_keys
from marquee.schemas import TableSpec
from marquee.scratch import scratch_path
from marquee.sources import folders
from marquee.sources.datasets import create_empty_df

log = logging.getLogger(__name__)

SCHEMA_FILE = "_schema.ddl"


@dataclass(frozen=True)
class Written:
    """Write metrics: the number of rows written, the dates written and the number of input rows rejected."""

    rows: int = 0
    dates: tuple[date, ...] = ()
    rejected: int = 0

    def __add__(self, other: "Written") -> "Written":
        dates = tuple(sorted({*self.dates, *other.dates}))
        return Written(self.rows + other.rows, dates, self.rejected + other.rejected)


def _cast_to_schema(df: DataFrame, spec: TableSpec) -> DataFrame:
    return df.selectExpr(
        *(
            f"CAST({name} AS {data_type}) AS {name}"
            for name, data_type in spec.columns.items()
        )
    )


@dataclass(frozen=True)
class DatedTable:
    """A date-partitioned table. Reads and writes access only the relevant partitions."""

    spark: SparkSession
    path: str
    spec: TableSpec

    def create(self) -> None:
        """Create the table if it does not exist, storing its Spark DDL schema in a file Parquet readers ignore."""
        folders.write_text_if_absent(
            self.spark, f"{self.path}/{SCHEMA_FILE}", self.spec.ddl
        )

    def dates(self) -> list[date]:
        """List the dates that have rows, in ascending order."""
        partition_values = folders.list_partition_values(
            self.spark, self.path, self.spec.date_column
        )
        return [date.fromisoformat(value) for value in partition_values]

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the partitions for `days` (default: all). Returns an empty DataFrame if the table does not exist."""
        existing_days = [day for day in self.dates() if days is None or day in days]
        if not existing_days:
            return create_empty_df(self.spark, self.spec)
        paths = (
            [self.path]
            if days is None
            else [self._folder(day) for day in existing_days]
        )
        reader = self.spark.read.schema(self.spec.ddl).option("basePath", self.path)
        return reader.parquet(*paths).selectExpr(*self.spec.columns)

    def append(self, df: DataFrame) -> Written:
        """Append `df` to a table with no key, leaving existing rows unchanged. Empty input writes no data files."""
        return self._write(_cast_to_schema(df, self.spec), "append")

    def replace(self, df: DataFrame, days: Collection[date]) -> Written:
        """Overwrite the partitions for `days` with the matching rows of `df`, clearing those with no matching rows.

        A null or duplicate key raises `KeyViolationError` before any partition is modified.
        """
        filtered_df = filter_by_dates_or_null(
            _cast_to_schema(df, self.spec), days, self.spec.date_column
        )
        with valid_keys(filtered_df, self.spec.key, self.spec.name) as validated_df:
            write_result = self._write(
                self._by_date(validated_df) if len(days) > 1 else validated_df,
                "overwrite",
            )
        self._clear(set(days) - set(write_result.dates))
        return write_result

    def replace_from(
        self,
        source: "DatedTable",
        days: Collection[date],
        transform: Callable[[DataFrame], DataFrame],
    ) -> Written:
        """Like `replace`, but read from a table with the same key. `transform` must preserve that key.

        The source rows are already validated and partitioned by date, so they are not shuffled again.
        """
        write_result = self._write(
            _cast_to_schema(transform(source.read(days)), self.spec), "overwrite"
        )
        self._clear(set(days) - set(write_result.dates))
        return write_result

    def merge(self, source_df: DataFrame, partitioned: bool = False) -> Written:
        """Copy in rows stored elsewhere, overwriting the partitions present in `source_df` and keeping the rest.

        Keys are validated first, in a separate scan of only the key columns. If the source is `partitioned`
        by date, the full rows are never shuffled.
        """
        df = _cast_to_schema(source_df, self.spec)
        require_valid_keys(df, self.spec.key, self.spec.name)
        return self._write(df if partitioned else self._by_date(df), "overwrite")

    def merge_from(
        self, source: "DatedTable", days: Collection[date] | None = None
    ) -> Written:
        """Like `merge`, but read from another copy of this table, whose keys were already validated on write."""
        return self._write(source.read(days), "overwrite")

    def _folder(self, day: date) -> str:
        return f"{self.path}/{self.spec.date_column}={day}"

    def _by_date(self, df: DataFrame) -> DataFrame:
        # Without rebalancing, every task would write a small file to every date partition. Rebalancing
        # co-locates each date's rows while still splitting large partitions across tasks.
        return df.hint("rebalance", self.spec.date_column)

    def _write(self, df: DataFrame, mode: str, *subpartition_columns: str) -> Written:
        date_column = self.spec.date_column
        observation = Observation()
        writer = df.observe(
            observation,
            count("*").alias("rows"),
            collect_set(date_column).alias("dates"),
        ).write
        if mode == "overwrite":
            writer = writer.option("partitionOverwriteMode", "dynamic")
        else:
            # Appends stage their files by attempt ID. With the default ID (always 0), this job would
            # also commit the output of completed tasks left behind by a killed job.
            writer = writer.option(
                "mapreduce.job.application.attempt.id", secrets.randbits(31)
            )
        writer.parquet(
            self.path, mode=mode, partitionBy=[date_column, *subpartition_columns]
        )
        metrics = observation.get
        log.info(
            "%s: wrote %d rows on %d dates",
            self.path,
            metrics["rows"],
            len(metrics["dates"]),
        )
        return Written(metrics["rows"], tuple(sorted(metrics["dates"])))

    def _clear(self, days: set[date]) -> None:
        # Dynamic partition overwrite skips dates with no rows, so clear each one with a static overwrite.
        for day in sorted(days.intersection(self.dates())):
            reader = self.spark.read.schema(self.spec.ddl).option(
                "partitionOverwriteMode", "static"
            )
            self.spark.sql(
                f"INSERT OVERWRITE {{table}} PARTITION ({self.spec.date_column} = '{day}') TABLE {{nothing}}",
                table=reader.parquet(self.path),
                nothing=create_empty_df(self.spark, self.spec).drop(
                    self.spec.date_column
                ),
            )
            log.info("%s: %s is now empty", self.path, day)


@dataclass(frozen=True)
class VersionedTable:
    """A table that is fully replaced on each write by creating a new version directory.

    Readers use the latest version with a `_SUCCESS` marker. The next version can therefore be
    computed from the current one, and an interrupted job leaves the current version active.
    """

    spark: SparkSession
    path: str
    spec: TableSpec

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._current() is not None

    def read(self) -> DataFrame:
        """Read the current version, returning an empty DataFrame if there is none."""
        current_path = self._current()
        if current_path is None:
            return create_empty_df(self.spark, self.spec)
        return self.spark.read.schema(self.spec.ddl).parquet(current_path)

    def replace(self, df: DataFrame) -> Written:
        """Replace the table's contents by writing `df` as a new version."""
        target_path = self._folder(max(self._versions(), default=0) + 1)
        observation = Observation()
        with valid_keys(
            _cast_to_schema(df, self.spec), self.spec.key, self.spec.name
        ) as validated_df:
            writer = validated_df.observe(observation, count("*").alias("rows")).write
            writer.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
            ).parquet(target_path)
        write_result = Written(observation.get["rows"])
        log.info("%s: wrote %d rows", target_path, write_result.rows)
        return write_result

    def _folder(self, version: int) -> str:
        return f"{self.path}/version={version}"

    def _versions(self) -> list[int]:
        return [
            int(value)
            for value in folders.list_partition_values(self.spark, self.path, "version")
        ]

    def _current(self) -> str | None:
        version_paths = (
            self._folder(version) for version in sorted(self._versions(), reverse=True)
        )
        return next(
            (
                path
                for path in version_paths
                if folders.exists(self.spark, f"{path}/_SUCCESS")
            ),
            None,
        )


@dataclass(frozen=True)
class TableFolder:
    """A directory with one table per subdirectory, holding a run's working tables or their published copies."""

    spark: SparkSession
    path: str

    @classmethod
    def in_scratch(cls, spark: SparkSession, label: str) -> "TableFolder":
        """Return a new, empty `TableFolder` in the session's scratch space."""
        return cls(spark, scratch_path(spark, label))

    def dated(self, spec: TableSpec) -> DatedTable:
        return DatedTable(self.spark, f"{self.path}/{spec.name}", spec)

    def versioned(self, spec: TableSpec) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.path}/{spec.name}", spec)
