"""The daily pipeline, from landing zone files to published metrics.

Every step either appends to a log or overwrites the run date's partition, so any failure can be recovered
by rerunning the same date.
"""

import logging
from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Observation

from marquee import schemas
from marquee.catalog.ratings import merge_load
from marquee.concurrency import map_concurrently, run_concurrently
from marquee.ingest import dumps
from marquee.ingest.feed import Feed, assemble_pulls
from marquee.ingest.jobs import (
    load_details,
    load_dump,
    load_trending,
    quarantine_corrupt_lines,
)
from marquee.metrics.jobs import ALL_METRICS, Metric
from marquee.plans.publishing import publish
from marquee.plans.repair import refresh_metrics, with_adjacent_days
from marquee.schemas import TableSpec
from marquee.scratch import cached
from marquee.snapshot.jobs import build_snapshot, restore_history
from marquee.snapshot.logs import read_stored_logs
from marquee.sources.landing import Landing
from marquee.sources.tables import TableFolder, Written

log = logging.getLogger(__name__)

WORKING_TABLES = (*schemas.RAW_TABLES, schemas.SNAPSHOT, *schemas.METRIC_TABLES)

# Maps each raw table to the JSON source that its load scans in full.
_JSON_SOURCES = {
    schemas.RAW_TRENDING: schemas.FEED_PAGES,
    schemas.RAW_DETAILS: schemas.DETAIL_RESPONSES,
}

# Chains run concurrently. Loads within a chain run in order and reuse data parsed by earlier loads.
_LOAD_CHAINS = (
    (schemas.RAW_TRENDING, schemas.RAW_DETAILS, schemas.MALFORMED_LINES),
    (schemas.RAW_BASICS,),
    (schemas.RAW_RATINGS,),
)


def create_tables(working: TableFolder) -> None:
    """Create the raw, snapshot and metric tables if they do not exist."""
    for spec in WORKING_TABLES:
        working.dated(spec).create()


def _load_ratings(
    landing: Landing, working: TableFolder, days: Collection[date]
) -> Written:
    """Append the ratings dumps and upsert them into the current ratings, so runs need not rescan older dumps."""
    written = load_dump(
        working, landing.read(schemas.RATINGS_DUMP, days), dumps.RATINGS
    )
    current_ratings = working.versioned(schemas.CURRENT_RATINGS)
    if not current_ratings.exists():
        merge_load(current_ratings, working.dated(schemas.RAW_RATINGS).read())
    elif written.rows:
        merge_load(
            current_ratings, working.dated(schemas.RAW_RATINGS).read(written.dates)
        )
    return written


def load_landed(
    landing: Landing,
    working: TableFolder,
    days: Collection[date],
    feed: Feed = Feed(),
    tables: Sequence[TableSpec] = (*schemas.RAW_TABLES, schemas.MALFORMED_LINES),
) -> dict[str, Written]:
    """Append data landed on `days` to `tables` (all four raw tables by default) and quarantine invalid records."""
    observations = {
        source: Observation()
        for table, source in _JSON_SOURCES.items()
        if table in tables
    }
    pages_df, responses_df = (
        landing.read(source, days, observations.get(source))
        for source in _JSON_SOURCES.values()
    )
    basics_df = landing.read(schemas.BASICS_DUMP, days)
    with cached(assemble_pulls(pages_df, feed)) as pulls_df:
        loaders = {
            schemas.RAW_TRENDING: lambda: load_trending(working, pulls_df),
            schemas.RAW_DETAILS: lambda: load_details(working, pulls_df, responses_df),
            schemas.RAW_BASICS: lambda: load_dump(working, basics_df, dumps.BASICS),
            schemas.RAW_RATINGS: lambda: _load_ratings(landing, working, days),
            schemas.MALFORMED_LINES: lambda: quarantine_corrupt_lines(
                working, landing.torn_lines(days, observations)
            ),
        }
        written = {}

        def run_chain(chain: Sequence[TableSpec]) -> None:
            written.update({spec: loaders[spec]() for spec in chain if spec in tables})

        map_concurrently(working.spark, run_chain, _LOAD_CHAINS)
    return {spec.name: written[spec] for spec in tables}


def _metrics_up_to(last_table: str | None) -> Sequence[Metric]:
    table_names = [metric.table.name for metric in ALL_METRICS]
    if last_table not in (None, *table_names):
        raise ValueError(f"{last_table!r} is none of the metric tables {table_names}")
    return (
        ALL_METRICS[: table_names.index(last_table) + 1] if last_table else ALL_METRICS
    )


def run_daily_refresh(
    run_date: date,
    landing: Landing,
    working: TableFolder,
    published: TableFolder,
    feed: Feed = Feed(),
    stop_after: str | None = None,
    full_restore: bool = True,
) -> dict[str, Written]:
    """Load, conform, compute metrics for and publish one day; return the write results per working table.

    `stop_after` names a metric table after which the run stops, with the snapshot published but no
    metrics. Use it to inspect a table before it is published, or to test failure recovery.

    If `full_restore` is false, only the days adjacent to the run date are restored from the archive. The
    published result is the same, so this suits a working folder that is discarded after each run.
    """
    days = [run_date]
    metrics = _metrics_up_to(stop_after)
    adjacent_days = with_adjacent_days(days)
    snapshot_table = working.dated(schemas.SNAPSHOT)
    archive = published.dated(schemas.SNAPSHOT)

    create_tables(working)
    load_results, _ = run_concurrently(
        working.spark,
        lambda: load_landed(landing, working, days, feed),
        lambda: restore_history(
            snapshot_table,
            archive.path,
            run_date,
            None if full_restore else adjacent_days,
        ),
    )
    snapshot_result = build_snapshot(
        snapshot_table, read_stored_logs(working, days), days
    )

    published_days = published.dated(schemas.TRENDING_TRACKER).dates()
    metric_results, _ = run_concurrently(
        working.spark,
        lambda: refresh_metrics(
            working, snapshot_table.read(adjacent_days), days, metrics, published_days
        ),
        lambda: publish(working, published, [schemas.SNAPSHOT], days),
    )
    report = {**load_results, schemas.SNAPSHOT.name: snapshot_result, **metric_results}
    if stop_after:
        log.warning(
            "the run for %s stopped after %s; start it again to finish",
            run_date,
            stop_after,
        )
        return report

    publish(
        working,
        published,
        schemas.METRIC_TABLES,
        sum(metric_results.values(), Written()).dates,
    )
    log.info(
        "refreshed %s: %s",
        run_date,
        {name: written.rows for name, written in report.items()},
    )
    return report
