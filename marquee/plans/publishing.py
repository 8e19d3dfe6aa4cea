"""Publishing of working tables for downstream readers and the next run."""

from collections.abc import Collection, Sequence
from datetime import date

from marquee.concurrency import map_concurrently
from marquee.schemas import TableSpec
from marquee.sources.tables import TableFolder, Written


def publish(
    working: TableFolder,
    published: TableFolder,
    tables: Sequence[TableSpec],
    changed_days: Collection[date] | None = None,
) -> dict[str, Written]:
    """Copy working tables to their published datasets, creating any that do not exist.

    Each non-empty working partition overwrites the published partition for that date; others are preserved.
    If `changed_days` is given, only those dates and any that are not yet published are copied.
    """

    def publish_table(spec: TableSpec) -> tuple[str, Written]:
        source = working.dated(spec)
        target = published.dated(spec)
        days = (
            None
            if changed_days is None
            else {*changed_days, *(set(source.dates()) - set(target.dates()))}
        )
        return spec.name, target.merge_from(source, days)

    return dict(map_concurrently(working.spark, publish_table, tables))
