"""Registry of streaming jobs and their source tables, keyed by job name."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql.streaming import DataStreamWriter

from marquee.schemas import FEED_PAGES, RATINGS_LOG, TableSpec
from marquee.sources.tables import TableFolder
from marquee.streaming import feed, sessions, snapshots
from marquee.streaming.runtime import read_file_stream


class StreamJob(NamedTuple):
    """A job's builder function and its source tables in argument order, each limited to the columns it reads."""

    build: Callable[..., DataStreamWriter]
    sources: tuple[TableSpec, ...]

    def writer(self, input_dir: str, tables: TableFolder) -> DataStreamWriter:
        """Build an unstarted writer that reads files arriving in `input_dir` and writes to `tables`."""
        return self.build(
            tables,
            *(
                read_file_stream(tables.spark, input_dir, source)
                for source in self.sources
            )
        )


STREAM_JOBS = {
    "feed": StreamJob(feed.load_trending, (FEED_PAGES,)),
    "health": StreamJob(feed.watch_health, (feed.TRENDING_INPUT,)),
    "enrichment": StreamJob(
        feed.enrich_sightings, (feed.TRENDING_INPUT, feed.DETAILS_INPUT)
    ),
    "snapshot": StreamJob(
        snapshots.maintain_snapshot,
        (snapshots.SIGHTINGS, snapshots.DETAILS, RATINGS_LOG),
    ),
    "tracker": StreamJob(snapshots.maintain_tracker, (snapshots.SIGHTINGS,)),
    "genres": StreamJob(snapshots.maintain_genres, (snapshots.GENRE_INPUT,)),
    "sessions": StreamJob(sessions.follow_sessions, (sessions.SIGHTINGS,)),
}
