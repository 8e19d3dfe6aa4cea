"""Jobs that append landed data to the raw tables and quarantine invalid records.

The raw and quarantine tables are append-only: reloading a day appends duplicates, and the snapshot
deduplicates to one row per title.
"""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from marquee.ingest import details, dumps, feed
from marquee.ingest.dumps import DumpSpec
from marquee.schemas import (
    FAILED_LOOKUPS,
    FAILED_PULLS,
    RAW_DETAILS,
    RAW_TRENDING,
    MALFORMED_LINES,
    TableSpec,
)
from marquee.scratch import cached
from marquee.sources.tables import TableFolder, Written

log = logging.getLogger(__name__)


def _append_and_quarantine(
    tables: TableFolder,
    raw_table: TableSpec,
    valid_df: DataFrame,
    quarantine_table: TableSpec,
    rejected_df: DataFrame,
) -> Written:
    # Write sequentially so the first write populates the shared cache. Concurrent writes would each compute it.
    raw_result = tables.dated(raw_table).append(valid_df)
    quarantine_result = tables.dated(quarantine_table).append(
        rejected_df.hint("rebalance", quarantine_table.date_column)
    )
    if quarantine_result.rows:
        log.warning(
            "%d failures are listed with reasons in %s",
            quarantine_result.rows,
            tables.dated(quarantine_table).path,
        )
    return replace(raw_result, rejected=quarantine_result.rows)


def load_trending(tables: TableFolder, pulls_df: DataFrame) -> Written:
    """Append the records of assembled pulls to the raw trending table and quarantine the failed pulls.

    `pulls_df` is read twice, so callers should cache it. The cache can also be reused by `load_details`.
    """
    valid_df = feed.build_raw_trending_rows(feed.explode_pull_records(pulls_df))
    return _append_and_quarantine(
        tables, RAW_TRENDING, valid_df, FAILED_PULLS, feed.failed_pulls(pulls_df)
    )


def load_details(
    tables: TableFolder, pulls_df: DataFrame, responses_df: DataFrame
) -> Written:
    """Append the details of each pulled record to the raw details table. Failed lookups do not fail the job."""
    requests_df = details.build_detail_requests(feed.explode_pull_records(pulls_df))
    with cached(details.join_responses(requests_df, responses_df)) as joined_df:
        valid_df = details.build_raw_detail_rows(joined_df)
        failed_df = details.failed_lookups(joined_df)
        return _append_and_quarantine(
            tables, RAW_DETAILS, valid_df, FAILED_LOOKUPS, failed_df
        )


def load_dump(tables: TableFolder, lines_df: DataFrame, spec: DumpSpec) -> Written:
    """Append the lines of full dumps to their raw table and quarantine the malformed ones."""
    # Both writes share a cache, so each file is decompressed once. Raw text is cached only for rejected lines.
    rejected_text = when(col("reason").isNotNull(), col("line_text"))
    with cached(
        dumps.parse_lines(lines_df, spec).withColumn("line_text", rejected_text)
    ) as parsed_df:
        valid_df = dumps.build_raw_dump_rows(parsed_df, spec)
        rejected_df = dumps.get_rejected_lines(parsed_df)
        return _append_and_quarantine(
            tables, spec.raw_table, valid_df, spec.quarantine, rejected_df
        )


def quarantine_corrupt_lines(tables: TableFolder, corrupt_df: DataFrame) -> Written:
    """Quarantine landed lines that could not be parsed."""
    table = tables.dated(MALFORMED_LINES)
    result = table.append(corrupt_df)
    if result.rows:
        log.warning(
            "%d unreadable lines are listed with reasons in %s", result.rows, table.path
        )
    return result
