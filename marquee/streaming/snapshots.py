"""Streaming jobs that incrementally update the daily snapshot and its metrics using the batch jobs' logic."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when
from pyspark.sql.streaming import DataStreamWriter

from marquee import schemas
from marquee.catalog.ratings import merge_load, get_rating_updates
from marquee.concurrency import run_concurrently
from marquee.metrics.jobs import with_previous_days
from marquee.metrics.movement import with_daily_change, with_velocity
from marquee.metrics.scorecards import genre_performance
from marquee.operators.calendar import collect_dates, shift_dates
from marquee.operators.joins import lookup_join
from marquee.schemas import SNAPSHOT_KEY, TableSpec
from marquee.scratch import cached, materialize
from marquee.snapshot.jobs import build_snapshot
from marquee.snapshot.titles import RawLogs, get_daily_trending, get_latest_per_day
from marquee.sources import folders
from marquee.sources.tables import TableFolder
from marquee.streaming.runtime import (
    BatchLog,
    build_checkpointed_writer,
    union_streams,
    split_streams,
    make_upsert_sink,
)

SIGHTINGS = schemas.TRENDING_LOG.without(
    "source", "original_title", "overview", "genre_ids"
)
DETAILS = schemas.DETAILS_LOG.without("source", "media_type")
GENRE_INPUT = schemas.TITLE_HISTORY.only(
    *SNAPSHOT_KEY, "genres", "popularity", "imdb_rating", "imdb_vote_count"
)

LIVE_TRACKER = TableSpec(
    "live_tracker",
    {**schemas.TRENDING_TRACKER.columns, **schemas.CONTENT_VELOCITY.columns},
    SNAPSHOT_KEY,
    "snapshot_date",
)


def _build_daily_latest_log(
    tables: TableFolder, name: str, source_spec: TableSpec
) -> BatchLog:
    columns = {**source_spec.columns, "snapshot_date": "date"}
    return BatchLog.of(tables, TableSpec(name, columns, date_column="snapshot_date"))


def _apply_rating_updates(snapshot_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Overwrite the rating and vote count of snapshot rows that have a match in `updates_df`."""
    columns = ("imdb_rating", "imdb_vote_count")
    joined_df = lookup_join(
        snapshot_df,
        updates_df.select("imdb_id", struct(*columns).alias("new")),
        ["imdb_id"],
    )
    update = col("new")
    return joined_df.withColumns(
        {
            name: when(update.isNull(), col(name)).otherwise(update[name])
            for name in columns
        }
    )


def maintain_snapshot(
    tables: TableFolder, trending: DataFrame, details: DataFrame, ratings: DataFrame
) -> DataStreamWriter:
    """Return a stream writer that incrementally updates the snapshot table.

    Each micro-batch rebuilds the date partitions for which it has trending or details records. Other partitions
    are rewritten from their existing rows, and only if they contain a title whose rating or vote count changed.
    """
    spark = tables.spark
    table = tables.dated(schemas.SNAPSHOT)
    sightings_log = _build_daily_latest_log(tables, "snapshot_sightings", SIGHTINGS)
    details_log = _build_daily_latest_log(tables, "snapshot_details", DETAILS)
    current_ratings = tables.versioned(schemas.CURRENT_RATINGS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        trending_df, details_df, ratings_df = split_streams(batch_df, 3)
        trending_dates, details_dates, updates_df = run_concurrently(
            spark,
            lambda: sightings_log.record(get_latest_per_day(trending_df), batch_id),
            lambda: details_log.record(get_latest_per_day(details_df), batch_id),
            lambda: (
                None
                if ratings_df.isEmpty()
                else materialize(
                    get_rating_updates(current_ratings.read(), ratings_df), "news"
                )
            ),
        )
        # Write a marker for each date before overwriting it in place, so a retried batch rebuilds it from the logs.
        marker_dir = f"{tables.path}/batch_logs/restated_days/batch_id={batch_id}"
        rebuild_dates = (
            trending_dates
            | details_dates
            | set(
                map(
                    date.fromisoformat,
                    folders.list_partition_values(spark, marker_dir, "day"),
                )
            )
        )
        if updates_df is not None and not updates_df.isEmpty():
            changed_df = updates_df.filter("changed").withColumnRenamed(
                "tconst", "imdb_id"
            )
            restated_dates = collect_dates(
                lookup_join(
                    table.read(set(table.dates()) - rebuild_dates),
                    changed_df,
                    ["imdb_id"],
                    "left_semi",
                )
            )
            for day in restated_dates:
                folders.make_folder(spark, f"{marker_dir}/day={day}")
            merge_load(current_ratings, ratings_df)
            if restated_dates:
                table.replace_from(
                    table,
                    restated_dates,
                    lambda existing_df: _apply_rating_updates(existing_df, changed_df),
                )
        if rebuild_dates:
            logs = RawLogs(
                sightings_log.read(rebuild_dates),
                details_log.read(rebuild_dates),
                current_ratings.read(),
            )
            build_snapshot(table, logs, rebuild_dates)

    combined_stream = union_streams(trending, details, ratings)
    return build_checkpointed_writer(
        combined_stream, tables, schemas.SNAPSHOT.name
    ).foreachBatch(process_batch)


def maintain_tracker(tables: TableFolder, trending: DataFrame) -> DataStreamWriter:
    """Incrementally update trend direction and velocity. Each trending record affects its own date and the next."""
    sightings_log = _build_daily_latest_log(tables, "tracker_sightings", SIGHTINGS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_dates = sightings_log.record(get_latest_per_day(batch_df), batch_id)
        affected_dates = batch_dates | shift_dates(batch_dates, 1)
        changes_df = with_daily_change(
            get_daily_trending(sightings_log.read(with_previous_days(affected_dates)))
        )
        # Cache the changes because `with_velocity` scans them twice, once to compute each day's bounds.
        with cached(changes_df.select(*schemas.TRENDING_TRACKER.columns)) as tracker_df:
            tables.dated(LIVE_TRACKER).replace(
                with_velocity(tracker_df), affected_dates
            )

    return build_checkpointed_writer(trending, tables, LIVE_TRACKER.name).foreachBatch(
        process_batch
    )


def maintain_genres(tables: TableFolder, snapshots: DataFrame) -> DataStreamWriter:
    """Upsert genre metrics as snapshot rows arrive. Streaming state holds only a few sums per date and genre."""
    writer = build_checkpointed_writer(
        genre_performance(snapshots), tables, schemas.GENRE_PERFORMANCE.name
    )
    return writer.outputMode("update").foreachBatch(
        make_upsert_sink(tables, schemas.GENRE_PERFORMANCE)
    )
