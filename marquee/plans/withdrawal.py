"""Deletion of withdrawn titles from the published history."""

import logging

from pyspark.sql import DataFrame

from marquee.metrics.jobs import build_metrics, with_previous_days
from marquee.operators.calendar import collect_dates
from marquee.schemas import SNAPSHOT
from marquee.scratch import materialize
from marquee.sources.tables import TableFolder, Written

log = logging.getLogger(__name__)


def delete_titles(tables: TableFolder, titles_df: DataFrame) -> dict[str, Written]:
    """Delete every `tmdb_id` in `titles_df` from all snapshots in `tables`, and rebuild the five metric tables.

    Only partitions containing one of the titles are rewritten, since no other title's metrics on a later day
    depend on them. Snapshots are written last, so rerunning an interrupted deletion finds the same dates. The
    titles remain in the raw logs, so rebuilding a day from the logs reintroduces them.
    """
    archive = tables.dated(SNAPSHOT)
    ids_df = materialize(titles_df.select("tmdb_id").dropna().distinct(), "withdrawn")
    days = collect_dates(archive.read().join(ids_df, "tmdb_id", "left_semi"))
    if not days:
        return {}
    remaining_df = materialize(
        archive.read(with_previous_days(days)).join(ids_df, "tmdb_id", "left_anti"),
        "remaining",
    )
    written = build_metrics(tables, remaining_df, days)
    written[SNAPSHOT.name] = archive.replace(remaining_df, days)
    log.info("%s: withdrew titles from %d dates", tables.path, len(days))
    return written
