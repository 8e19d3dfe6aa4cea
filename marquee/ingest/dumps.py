"""Parsing and validation of the daily catalog and ratings TSV dumps.

Lines are split manually instead of with the CSV reader: the files have no quoting, missing fields must be
distinguished from null fields, and rejected lines are quarantined verbatim.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    get,
    lit,
    size,
    split,
    substring_index,
    timestamp_add,
    when,
)

from marquee import schemas
from marquee.functions.json_fields import finite_or_null
from marquee.functions.text import matches
from marquee.ingest.lineage import BASICS_SOURCE, RATINGS_SOURCE, add_lineage_columns
from marquee.operators.parsing import with_columns_no_pushdown
from marquee.schemas import TableSpec

NULL_MARKER = "\\N"
HEADER_PREFIX = "tconst"
PUBLICATION_HOUR = 6

# Catalog title types for films and series. Other types, such as shorts and episodes, are not loaded.
FILM_AND_SERIES_TYPES = ("movie", "tvSeries", "tvMiniSeries", "tvMovie")

# Required format for each numeric type. A cast alone would accept `1e3`, `-1` and ` 7`.
NUMBER_PATTERNS = {"int": "[0-9]+", "double": r"[0-9]+(\.[0-9]+)?"}


def films_and_series(basics: DataFrame) -> DataFrame:
    """Filter the catalog to the title types that can appear in the trending feed."""
    return basics.filter(col("title_type").isin(*FILM_AND_SERIES_TYPES))


@dataclass(frozen=True)
class DumpSpec:
    """Configuration for a dump: its landing table, fields in file order, target tables and row filter."""

    landed: TableSpec
    fields: dict[str, str]
    source: str
    raw_table: TableSpec
    quarantine: TableSpec
    wanted: Callable[[DataFrame], DataFrame] = lambda df: df


BASICS = DumpSpec(
    schemas.BASICS_DUMP,
    schemas.BASICS_FIELDS,
    BASICS_SOURCE,
    schemas.RAW_BASICS,
    schemas.REJECTED_BASICS,
    films_and_series,
)
RATINGS = DumpSpec(
    schemas.RATINGS_DUMP,
    schemas.RATINGS_FIELDS,
    RATINGS_SOURCE,
    schemas.RAW_RATINGS,
    schemas.REJECTED_RATINGS,
)


def _get_cell(index: int) -> Column:
    cell = get("cells", index)
    return when(~cell.isin("", NULL_MARKER), cell)


def parse_lines(lines_df: DataFrame, spec: DumpSpec) -> DataFrame:
    """Parse each data line into typed columns, setting `reason` if the line is malformed.

    Empty lines and headers are skipped at any position, since a dump may span multiple files.
    """
    line = col("line_text")
    reject_reason = when(size("cells") != len(spec.fields), "wrong_field_count")
    typed_columns = {}
    for index, (name, data_type) in enumerate(spec.fields.items()):
        cell = _get_cell(index)
        typed_columns[name] = cell.try_cast(data_type)
        if data_type in NUMBER_PATTERNS:
            is_valid = (
                matches(cell, NUMBER_PATTERNS[data_type])
                & finite_or_null(typed_columns[name]).isNotNull()
            )
            reject_reason = reject_reason.when(
                cell.isNotNull() & ~is_valid, f"bad_{name}"
            )
    data_lines_df = lines_df.filter(
        (line != "") & (substring_index(line, "\t", 1) != HEADER_PREFIX)
    )
    split_df = data_lines_df.withColumn("cells", split(line, "\t"))
    return with_columns_no_pushdown(
        split_df, {**typed_columns, "reason": reject_reason}
    ).drop("cells")


def get_valid_lines(parsed_df: DataFrame, spec: DumpSpec) -> DataFrame:
    """Return `dump_date` and the dump's fields for the valid lines from `parse_lines`."""
    return parsed_df.filter(col("reason").isNull()).select("dump_date", *spec.fields)


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the malformed lines from `parse_lines` with their rejection reason."""
    return parsed_df.filter(col("reason").isNotNull()).select(
        "dump_date", "line_text", "reason"
    )


def build_raw_dump_rows(parsed_df: DataFrame, spec: DumpSpec) -> DataFrame:
    """Build raw table rows from the valid lines from `parse_lines` that pass the dump's row filter."""
    published_at = timestamp_add(
        "HOUR", lit(PUBLICATION_HOUR), col("dump_date").cast("timestamp_ntz")
    )
    return add_lineage_columns(
        spec.wanted(get_valid_lines(parsed_df, spec)), published_at, spec.source
    )
