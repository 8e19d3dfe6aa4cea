"""Sessionization of title sightings, with a 24-hour inactivity gap.

Spark's session windows either require a watermark, which would drop late rows, or emit every session in every
batch. Instead, sessions are stored in a log partitioned by end date, and each batch reprocesses only those it
could affect.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    explode,
    lit,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from marquee.functions.dates import ntz_to_date
from marquee.schemas import TRENDING_LOG, TableSpec
from marquee.scratch import materialize_with_metrics
from marquee.sources.tables import TableFolder
from marquee.streaming.runtime import BatchLog, build_checkpointed_writer

MAX_SESSION_GAP = timedelta(hours=24)

SIGHTINGS = TRENDING_LOG.only("ingested_at", "tmdb_id", "popularity")

# Sessions are keyed by title and end time. When the end moves, a tombstone (`live` = false) deletes the old key.
TITLE_SESSIONS = TableSpec(
    "title_sessions",
    {
        "tmdb_id": "bigint",
        "first_seen_at": "timestamp_ntz",
        "last_seen_at": "timestamp_ntz",
        "sightings": "bigint",
        "peak_popularity": "double",
        "live": "boolean",
        "end_date": "date",
    },
    ("tmdb_id", "last_seen_at"),
    "end_date",
)


def _aggregate_daily_spans(sightings: DataFrame) -> DataFrame:
    """Aggregate sightings into one span per title and day.

    Sightings on the same day are always within the session gap, so they can be combined map-side.
    """
    spans = sightings.groupBy("tmdb_id", ntz_to_date("ingested_at").alias("day")).agg(
        F.min("ingested_at").alias("first_seen_at"),
        F.max("ingested_at").alias("last_seen_at"),
        count("*").alias("sightings"),
        F.max("popularity").alias("peak_popularity"),
    )
    return spans.drop("day")


def _compute_session_changes(
    existing_sessions: DataFrame, spans: DataFrame
) -> DataFrame:
    """Merge new `spans` with each other and with `existing_sessions`, returning the upserts and tombstones to log."""
    intervals = existing_sessions.withColumn("is_new", lit(False)).unionByName(
        spans.withColumn("is_new", lit(True))
    )
    title_window = Window.partitionBy("tmdb_id").orderBy("first_seen_at", "is_new")
    max_previous_end = F.max("last_seen_at").over(
        title_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    old_ends = collect_list(when(~col("is_new"), col("last_seen_at")))
    return (
        intervals.withColumn(
            "opens", col("first_seen_at") > max_previous_end + MAX_SESSION_GAP
        )
        .withColumn("session_no", count_if("opens").over(title_window))
        .groupBy("tmdb_id", "session_no")
        .agg(
            F.min("first_seen_at").alias("first_seen_at"),
            F.max("last_seen_at").alias("new_end"),
            F.sum("sightings").alias("sightings"),
            F.max("peak_popularity").alias("peak_popularity"),
            bool_or("is_new").alias("changed"),
            old_ends.alias("old_ends"),
        )
        .filter("changed")
        .withColumn("last_seen_at", explode(array_union("old_ends", array("new_end"))))
        .withColumns(
            {
                "live": col("last_seen_at") == col("new_end"),
                "end_date": ntz_to_date("last_seen_at"),
            }
        )
    )


def _filter_live_sessions(log_df: DataFrame) -> DataFrame:
    return log_df.filter("live").drop("live", "end_date")


def read_sessions(tables: TableFolder) -> DataFrame:
    """Read the sessions written so far by `follow_sessions`, including open ones."""
    return _filter_live_sessions(BatchLog.of(tables, TITLE_SESSIONS).current())


def follow_sessions(tables: TableFolder, trending: DataFrame) -> DataStreamWriter:
    """Update each title's sessions incrementally. A late sighting can extend a session or merge two sessions."""
    log = BatchLog.of(tables, TITLE_SESSIONS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spans, metrics = materialize_with_metrics(
            _aggregate_daily_spans(batch_df),
            "spans",
            since=F.min(ntz_to_date("first_seen_at")),
        )
        if metrics["since"]:
            candidate_days = [
                day for day in log.dates() if day >= metrics["since"] - MAX_SESSION_GAP
            ]
            existing_sessions = _filter_live_sessions(
                log.current(
                    candidate_days, before_batch=batch_id, only=spans.select("tmdb_id")
                )
            )
            log.record(_compute_session_changes(existing_sessions, spans), batch_id)

    sightings = trending.filter(col("tmdb_id") != 0)
    return build_checkpointed_writer(
        sightings, tables, TITLE_SESSIONS.name
    ).foreachBatch(process_batch)
