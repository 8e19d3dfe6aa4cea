"""The landing zone, where fetchers write raw data partitioned by day:

feed_pages/day=2026-01-12/*.json          one JSON line per page, with the response in `body`
detail_responses/day=2026-01-12/*.json    one JSON line per detail request, with the response in `body`
basics_dump/day=2026-01-12/*.gz           the tab-separated catalog, in one or more files
ratings_dump/day=2026-01-12/*.gz          the tab-separated ratings
"""

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import date

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set, count, lit, trim, when

from marquee.functions.dates import ntz_to_date
from marquee.functions.json_fields import parse_object_or_null
from marquee.operators.parsing import with_columns_no_pushdown
from marquee.schemas import DETAIL_RESPONSES, FEED_PAGES, TableSpec
from marquee.sources import folders
from marquee.sources.datasets import create_empty_df

# The timestamp column that determines the day partition for each JSON source. All other sources are TSV dumps.
_JSON_TIMESTAMP_COLUMNS = {FEED_PAGES: "pulled_at", DETAIL_RESPONSES: "fetched_at"}
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
_LANDED_LINES = TableSpec("landed_lines", {"value": "string", "day": "date"})


def _parse_json_lines(lines_df: DataFrame, source: TableSpec) -> DataFrame:
    """Parse non-blank JSON lines into a `row` struct, adding a rejection `reason` for malformed lines."""
    line, row = col("value"), col("row")
    reason = when(row.isNull(), "unparsable_line").when(
        row[_JSON_TIMESTAMP_COLUMNS[source]].isNull(), "no_stamp"
    )
    parsed_df = with_columns_no_pushdown(
        lines_df.filter(trim(line) != ""),
        {"row": parse_object_or_null(line, source.ddl)},
    )
    return with_columns_no_pushdown(parsed_df, {"reason": reason})


def _observe_parse_metrics(parsed_df: DataFrame, observation: Observation) -> DataFrame:
    malformed_file = when(col("reason").isNotNull(), col("file"))
    return parsed_df.observe(
        observation,
        count("*").alias("lines"),
        collect_set(malformed_file).alias("torn_files"),
    )


def _needs_malformed_line_scan(observation: Observation | None) -> Column:
    """Return a predicate for the files to scan for malformed lines. Without load metrics, it matches all files."""
    try:
        metrics = observation.get if observation else {}
    except Py4JJavaError:
        # Spark drops an observation when it prunes the empty part of the plan that contains it.
        metrics = {}
    return (
        col("file").isin(metrics["torn_files"]) if metrics.get("lines") else lit(True)
    )


@dataclass(frozen=True)
class Landing:
    """Reads files from a landing directory and writes captured tables back in the same layout."""

    spark: SparkSession
    path: str

    def days(self, source: TableSpec) -> list[date]:
        """List the partition dates of `source` in ascending order."""
        partition_values = folders.list_partition_values(
            self.spark, f"{self.path}/{source.name}", "day"
        )
        return [date.fromisoformat(value) for value in partition_values]

    def read(
        self,
        source: TableSpec,
        days: Collection[date] | None = None,
        observation: Observation | None = None,
    ) -> DataFrame:
        """Read `source` with its declared columns, optionally filtered to `days`.

        For JSON sources, `observation` records which files contain malformed lines (see `torn_lines`).
        """
        lines_df = self._lines(source, days)
        if source in _JSON_TIMESTAMP_COLUMNS:
            parsed_df = (
                _observe_parse_metrics(_parse_json_lines(lines_df, source), observation)
                if observation
                else _parse_json_lines(lines_df, source)
            )
            return parsed_df.filter("reason IS NULL").select(
                *(f"row.{name}" for name in source.columns)
            )
        return self._spread(lines_df).select(
            col("day").alias("dump_date"), col("value").alias("line_text")
        )

    def torn_lines(
        self,
        days: Collection[date] | None = None,
        observations: Mapping[TableSpec, Observation] | None = None,
    ) -> DataFrame:
        """Return the malformed JSON lines that `read` skips (e.g. truncated by a fetcher crash), with the reason.

        For sources with `observations` from a completed load of these days, only the affected files are rescanned.
        """
        observations = observations or {}
        pages_df, responses_df = (
            _parse_json_lines(
                self._lines(source, days).filter(
                    _needs_malformed_line_scan(observations.get(source))
                ),
                source,
            ).selectExpr(
                "day AS landed_date",
                f"'{source.name}' AS landed_as",
                "value AS line_text",
                "reason",
            )
            for source in _JSON_TIMESTAMP_COLUMNS
        )
        return pages_df.unionByName(responses_df).filter("reason IS NOT NULL")

    def write(self, source: TableSpec, df: DataFrame) -> None:
        """Write captured rows of `source` to the landing zone unchanged, so they can be reingested."""
        source_path = f"{self.path}/{source.name}"
        if source in _JSON_TIMESTAMP_COLUMNS:
            writer = df.withColumn(
                "day", ntz_to_date(_JSON_TIMESTAMP_COLUMNS[source])
            ).write.partitionBy("day")
            writer.mode("append").option("timestampNTZFormat", _TIMESTAMP_FORMAT).json(
                source_path
            )
        else:
            writer = df.select(
                col("dump_date").alias("day"), "line_text"
            ).write.partitionBy("day")
            writer.mode("append").text(source_path, compression="gzip")

    def _lines(self, source: TableSpec, days: Collection[date] | None) -> DataFrame:
        source_path = f"{self.path}/{source.name}"
        paths = [
            f"{source_path}/day={day}"
            for day in self.days(source)
            if days is None or day in days
        ]
        if not paths:
            return create_empty_df(self.spark, _LANDED_LINES).withColumn(
                "file", lit("")
            )
        lines_df = (
            self.spark.read.option("basePath", source_path)
            .schema(_LANDED_LINES.ddl)
            .text(paths)
        )
        return lines_df.withColumn("file", col("_metadata.file_name"))

    def _spread(self, lines_df: DataFrame) -> DataFrame:
        # Gzip is not splittable. With fewer files than cores, rebalance so only decompression has low parallelism.
        num_cores = self.spark.sparkContext.defaultParallelism
        return (
            lines_df.hint("rebalance")
            if len(lines_df.inputFiles()) < num_cores
            else lines_df
        )
