"""Reports built from the published metric tables, reading only the requested date partition."""

from collections.abc import Callable
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame

from marquee import schemas
from marquee.reports import boards
from marquee.schemas import TableSpec
from marquee.sources.tables import TableFolder


class Report(NamedTuple):
    """A report builder and its source metric table. If `by_date` is false, all dates are always read."""

    build: Callable[[DataFrame], DataFrame]
    table: TableSpec
    by_date: bool = True


REPORTS = {
    report.build.__name__: report
    for report in (
        Report(boards.refresh_status, schemas.TRENDING_TRACKER, by_date=False),
        Report(boards.available_dates, schemas.TRENDING_TRACKER, by_date=False),
        Report(boards.popularity_trend, schemas.TRENDING_TRACKER, by_date=False),
        Report(boards.top_trending, schemas.TRENDING_TRACKER),
        Report(boards.top_genres, schemas.GENRE_PERFORMANCE),
        Report(boards.genre_rating_vs_popularity, schemas.GENRE_PERFORMANCE),
        Report(boards.top_networks, schemas.NETWORK_SCORECARD),
        Report(boards.network_rating_vs_popularity, schemas.NETWORK_SCORECARD),
        Report(boards.top_velocity, schemas.CONTENT_VELOCITY),
        Report(boards.breakout_titles, schemas.CONTENT_VELOCITY),
        Report(boards.fading_titles, schemas.CONTENT_VELOCITY),
        Report(boards.velocity_label_counts, schemas.CONTENT_VELOCITY),
        Report(boards.decade_popularity, schemas.CATALOG_ENGAGEMENT),
        Report(boards.decade_rating, schemas.CATALOG_ENGAGEMENT),
    )
}


def build_published_report(
    published_tables: TableFolder, name: str, day: date | None = None
) -> DataFrame:
    """Build the named report for `day`, or for all dates if omitted. It has no data until tables are published."""
    report = REPORTS[name]
    days = [day] if day and report.by_date else None
    return report.build(published_tables.dated(report.table).read(days))
