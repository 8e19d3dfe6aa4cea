"""Jobs that rebuild the metric tables for a given set of dates."""

import logging
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame

from marquee import schemas
from marquee.concurrency import map_concurrently
from marquee.metrics import movement, scorecards
from marquee.operators.calendar import (
    filter_by_dates,
    shift_dates,
    filter_by_dates_or_null,
)
from marquee.operators.keys import require_valid_keys
from marquee.schemas import TableSpec
from marquee.scratch import cached
from marquee.sources.tables import TableFolder, Written

log = logging.getLogger(__name__)


def with_previous_days(days: Collection[date]) -> set[date]:
    """Return `days` plus the day before each, which covers all snapshots their metrics read."""
    return {*days, *shift_dates(days, -1)}


@dataclass(frozen=True)
class Metric:
    """A metric table and the transformation that computes it from the snapshots.

    `looks_back` marks metrics that also read the previous day. `rejects` selects the snapshot rows that the
    metric must exclude.
    """

    table: TableSpec
    compute: Callable[[DataFrame], DataFrame]
    looks_back: bool = False
    rejects: Callable[[DataFrame], DataFrame] | None = None

    def days_read(self, days: Collection[date]) -> Collection[date]:
        """Return the snapshot dates required to compute the metric for `days`."""
        return with_previous_days(days) if self.looks_back else days

    def rows_on(self, snapshots: DataFrame, days: Collection[date]) -> DataFrame:
        """Compute the metric for `days`, reading only the required snapshots."""
        return filter_by_dates(
            self.compute(filter_by_dates(snapshots, self.days_read(days))), days
        )


TRACKER = Metric(schemas.TRENDING_TRACKER, movement.trending_tracker, looks_back=True)
GENRES = Metric(schemas.GENRE_PERFORMANCE, scorecards.genre_performance)
NETWORKS = Metric(schemas.NETWORK_SCORECARD, scorecards.network_scorecard)
VELOCITY = Metric(schemas.CONTENT_VELOCITY, movement.content_velocity, looks_back=True)
CATALOG = Metric(
    schemas.CATALOG_ENGAGEMENT,
    scorecards.catalog_engagement,
    rejects=scorecards.untyped_catalog_rows,
)
ALL_METRICS = (TRACKER, GENRES, NETWORKS, VELOCITY, CATALOG)


def build_metric(
    tables: TableFolder, metric: Metric, snapshots: DataFrame, days: Collection[date]
) -> Written:
    """Overwrite `days` in one metric table. Reruns are idempotent, and days with no results are cleared."""
    table = tables.dated(metric.table)
    source_df = filter_by_dates_or_null(snapshots, metric.days_read(days))
    if metric is VELOCITY:
        # Caching preserves the partitioning by title, which the key validation can reuse.
        with cached(movement.trending_tracker(source_df)) as changes:
            result = table.replace(movement.with_velocity(changes), days)
    else:
        result = table.replace(metric.compute(source_df), days)
    rejected_count = (
        metric.rejects(filter_by_dates(snapshots, days)).count()
        if metric.rejects
        else 0
    )
    if rejected_count:
        log.warning(
            "%s: left out %d rows that would have had a null key",
            metric.table.name,
            rejected_count,
        )
    return replace(result, rejected=rejected_count)


def build_metrics(
    tables: TableFolder,
    snapshots: DataFrame,
    days: Collection[date],
    metrics: Sequence[Metric] = ALL_METRICS,
) -> dict[str, Written]:
    """Rebuild `days` in several metric tables, creating any that are missing, and return results by table name.

    An invalid metric key can only come from an invalid snapshot key, so validating the snapshots first ensures
    that no table is overwritten when another would fail key validation.
    """
    source_df = filter_by_dates_or_null(snapshots, with_previous_days(days))
    require_valid_keys(source_df, schemas.SNAPSHOT.key, schemas.SNAPSHOT.name)

    # Velocity is the tracker's change, min-max scaled. Reusing the stored tracker rows avoids a shuffle by title.
    reuse_tracker = TRACKER in metrics and VELOCITY in metrics
    results = {}

    def build(metric: Metric) -> None:
        results[metric] = build_metric(tables, metric, snapshots, days)
        if reuse_tracker and metric is TRACKER:
            tracker = tables.dated(TRACKER.table)
            velocity = tables.dated(VELOCITY.table)
            results[VELOCITY] = velocity.replace_from(
                tracker, days, movement.with_velocity
            )

    for metric in metrics:
        tables.dated(metric.table).create()
    map_concurrently(
        tables.spark,
        build,
        [metric for metric in metrics if not (reuse_tracker and metric is VELOCITY)],
    )
    return {metric.table.name: results[metric] for metric in metrics}
