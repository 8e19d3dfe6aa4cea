"""Rebuilds and backfills of snapshot dates and their downstream metrics."""

import logging
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from marquee.metrics.jobs import ALL_METRICS, Metric, build_metrics
from marquee.operators.calendar import shift_dates, date_span
from marquee.schemas import SNAPSHOT, TRENDING_TRACKER
from marquee.snapshot.jobs import build_snapshot
from marquee.snapshot.titles import RawLogs
from marquee.sources.tables import TableFolder, Written

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BackfillResult:
    """The missing dates that were backfilled, and those left unfilled for lack of raw data."""

    filled: tuple[date, ...]
    unfilled: tuple[date, ...]


def with_adjacent_days(days: Collection[date]) -> set[date]:
    """Return `days` plus the day before and after each: the snapshot dates that `refresh_metrics` reads."""
    return {*shift_dates(days, -1), *days, *shift_dates(days, 1)}


def refresh_metrics(
    working: TableFolder,
    snapshots_df: DataFrame,
    changed_days: Collection[date],
    metrics: Sequence[Metric] = ALL_METRICS,
    external_metric_days: Collection[date] = (),
) -> dict[str, Written]:
    """Rebuild the metrics for the snapshot dates in `changed_days`.

    If the day after a changed date already has metrics, in `working` or per `external_metric_days`, they
    were computed against the old snapshot, so that day's lookback metrics are rebuilt too.
    """
    written = build_metrics(working, snapshots_df, changed_days, metrics)
    computed_days = {*working.dated(TRENDING_TRACKER).dates(), *external_metric_days}
    stale_days = (shift_dates(changed_days, 1) & computed_days) - set(changed_days)
    if stale_days:
        lookback_metrics = [metric for metric in metrics if metric.looks_back]
        for name, result in build_metrics(
            working, snapshots_df, stale_days, lookback_metrics
        ).items():
            written[name] += result
    return written


def rebuild_days(
    working: TableFolder, logs: RawLogs, days: Collection[date]
) -> dict[str, Written]:
    """Rebuild the snapshot and metrics for `days` from the raw logs, to pick up late-arriving or corrected data."""
    snapshot_table = working.dated(SNAPSHOT)
    written = {SNAPSHOT.name: build_snapshot(snapshot_table, logs, days)}
    return written | refresh_metrics(
        working, snapshot_table.read(with_adjacent_days(days)), days
    )


def find_missing_days(working: TableFolder) -> set[date]:
    """Return the dates with no rows between the snapshot table's first and last date."""
    existing_days = working.dated(SNAPSHOT).dates()
    return set(date_span(existing_days)) - set(existing_days)


def backfill_gaps(working: TableFolder, logs: RawLogs) -> BackfillResult:
    """Backfill the dates returned by `find_missing_days` from the raw logs, and rebuild their metrics.

    New snapshots are staged and merged into the table last. Until then the dates still count as missing,
    so an interrupted backfill is completed by the next one.
    """
    snapshot_table = working.dated(SNAPSHOT)
    missing_days = find_missing_days(working)
    staging = TableFolder.in_scratch(working.spark, "backfill").dated(SNAPSHOT)
    filled = build_snapshot(staging, logs, missing_days).dates
    if filled:
        refresh_metrics(
            working,
            snapshot_table.read(with_adjacent_days(filled)).unionByName(staging.read()),
            filled,
        )
        snapshot_table.merge_from(staging)
    unfilled = tuple(sorted(missing_days - set(filled)))
    if unfilled:
        log.warning("no raw data to fill %s", ", ".join(map(str, unfilled)))
    return BackfillResult(filled, unfilled)
