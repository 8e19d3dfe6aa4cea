"""Ratings history. A load is one full dump: all rows of the ratings log with the same ingestion timestamp."""

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    covar_pop,
    explode,
    get,
    lag,
    lead,
    length,
    lit,
    sort_array,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from marquee.functions.dates import ntz_to_date
from marquee.functions.media import media_type_or_unknown
from marquee.operators.calendar import get_adjacent_timestamps
from marquee.operators.joins import lookup_join
from marquee.operators.latest import latest_per_key
from marquee.schemas import SNAPSHOT_KEY, TableSpec
from marquee.scratch import materialize
from marquee.snapshot.titles import RATING_RECENCY, get_latest_titles, normalize_ratings
from marquee.sources.tables import DatedTable, VersionedTable, Written

log = logging.getLogger(__name__)

MERGED_LOADS = TableSpec(
    "merged_loads",
    {"ingested_at": "timestamp_ntz", "row_count": "bigint", "ingest_date": "date"},
    date_column="ingest_date",
)


def merge_load(table: VersionedTable, load_df: DataFrame) -> Written:
    """Upsert a load into the current ratings table.

    The latest rating and the earliest `first_seen_at` are kept regardless of which side they come from, so
    the merge is idempotent and loads can be applied in any order or combined into one batch.
    """
    incoming_df = normalize_ratings(load_df).withColumn(
        "first_seen_at", col("rated_at")
    )
    merged_df = (
        table.read()
        .unionByName(incoming_df)
        .groupBy("tconst")
        .agg(
            F.max(struct(*RATING_RECENCY)).alias("newest"),
            F.min("first_seen_at").alias("first_seen_at"),
        )
    )
    return table.replace(merged_df.select("tconst", "newest.*", "first_seen_at"))


def merge_pending_loads(table: VersionedTable, ratings_log_df: DataFrame) -> int:
    """Merge unprocessed loads into the table, oldest first, and return the number of loads merged.

    Each merged load is recorded in a checkpoint table, so an interrupted job resumes where it stopped. The
    checkpoint includes the row count, so a load that has since received more rows is merged again.
    """
    checkpoint_table = DatedTable(
        table.spark, f"{table.path}/{MERGED_LOADS.name}", MERGED_LOADS
    )
    loads_df = ratings_log_df.groupBy("ingested_at").agg(count("*").alias("row_count"))
    unmerged_df = loads_df.join(
        checkpoint_table.read(), ["ingested_at", "row_count"], "left_anti"
    )
    pending_df = materialize(
        unmerged_df.withColumn("ingest_date", ntz_to_date("ingested_at")),
        "pending-loads",
    )

    merge_count, remaining_df = 0, pending_df
    while (
        load_ts := remaining_df.agg(F.min("ingested_at").cast("string")).first()[0]
    ) is not None:
        load_filter = f"ingested_at = TIMESTAMP_NTZ'{load_ts}'"
        merge_load(table, ratings_log_df.filter(load_filter))
        checkpoint_table.append(pending_df.filter(load_filter))
        merge_count = merge_count + 1
        remaining_df = pending_df.filter(f"ingested_at > TIMESTAMP_NTZ'{load_ts}'")
    log.info("%s: %d merges", table.path, merge_count)
    return merge_count


def get_rating_updates(current_df: DataFrame, load_df: DataFrame) -> DataFrame:
    """Return the titles a load would insert or update in `current_df`, and whether rating or votes `changed`."""
    newest, stored = col("newest"), col("stored")
    incoming_df = normalize_ratings(load_df).groupBy("tconst")
    incoming_df = incoming_df.agg(
        F.max(struct(*RATING_RECENCY)).alias("newest"),
        F.min("rated_at").alias("earliest"),
    )
    existing_df = current_df.select(
        "tconst", struct(*RATING_RECENCY).alias("stored"), "first_seen_at"
    )
    is_newer = stored.isNull() | (newest > stored)
    same_values = newest.dropFields("rated_at").eqNullSafe(
        stored.dropFields("rated_at")
    )
    return (
        incoming_df.join(existing_df, "tconst", "left")
        .filter(is_newer | (col("earliest") < col("first_seen_at")))
        .select("tconst", "newest.*", (is_newer & ~same_values).alias("changed"))
    )


def _build_change_struct(
    stamp: Column, change_type: str, old: Column, new: Column
) -> Column:
    return struct(
        stamp.alias("ingested_at"),
        col("tconst"),
        lit(change_type).alias("change_type"),
        old["imdb_rating"].alias("old_rating"),
        new["imdb_rating"].alias("new_rating"),
        old["imdb_vote_count"].alias("old_votes"),
        new["imdb_vote_count"].alias("new_votes"),
    )


def build_change_log(ratings_log_df: DataFrame) -> DataFrame:
    """Return the titles that each load added, removed or changed relative to the previous load.

    Uses a single window over each title's ratings instead of joining loads pairwise. A row whose previous or
    next row is not from the adjacent load indicates an addition or a removal, respectively.
    """
    timestamps_df = ratings_log_df.select(col("ingested_at").alias("rated_at"))
    loads_df = materialize(get_adjacent_timestamps(timestamps_df, "rated_at"), "loads")
    deduped_df = latest_per_key(
        normalize_ratings(ratings_log_df), ["tconst", "rated_at"], RATING_RECENCY[1:]
    )
    title_window = Window.partitionBy("tconst").orderBy("rated_at")
    ratings_df = (
        lookup_join(deduped_df, loads_df, ["rated_at"])
        .withColumn("value", struct("imdb_rating", "imdb_vote_count"))
        .withColumns(
            {
                "before": lag("value").over(title_window),
                "continues": lag("rated_at")
                .over(title_window)
                .eqNullSafe(col("previous")),
                "stays": lead("rated_at").over(title_window).eqNullSafe(col("next")),
            }
        )
    )
    rated_at = col("rated_at")
    value = col("value")
    prev_value = col("before")
    null_value = lit(None).cast(ratings_df.schema["value"].dataType)
    upsert_event = when(
        ~col("continues"), _build_change_struct(rated_at, "added", null_value, value)
    ).when(
        prev_value != value,
        _build_change_struct(rated_at, "changed", prev_value, value),
    )
    delete_event = when(
        ~col("stays"), _build_change_struct(col("next"), "removed", value, null_value)
    )
    changes_df = ratings_df.select(
        explode(array(upsert_event, delete_event)).alias("change")
    )
    return changes_df.filter(col("change").isNotNull()).select("change.*")


def join_ratings_as_of(titles: DataFrame, ratings_log_df: DataFrame) -> DataFrame:
    """Join each row to its rating as of the end of `snapshot_date` and to the title's latest rating.

    Each title's ratings are collected into an array with one entry per day, newest first. This keeps the join
    many-to-one and bounds the array size by the number of days, regardless of how often the title was loaded.
    """
    ratings_df = normalize_ratings(ratings_log_df).withColumn(
        "rated_on", ntz_to_date("rated_at")
    )
    daily_ratings = collect_list(struct("rated_on", *RATING_RECENCY))
    history_df = (
        latest_per_key(ratings_df, ["tconst", "rated_on"], RATING_RECENCY)
        .groupBy(col("tconst").alias("imdb_id"))
        .agg(sort_array(daily_ratings, asc=False).alias("history"))
    )
    as_of_entry = get(
        F.filter("history", lambda entry: entry["rated_on"] <= col("snapshot_date")), 0
    )
    latest_rating = get("history", 0)["imdb_rating"]
    return (
        lookup_join(titles.select(*SNAPSHOT_KEY, "imdb_id"), history_df, ["imdb_id"])
        .withColumn("known", as_of_entry)
        .select(
            *SNAPSHOT_KEY,
            "imdb_id",
            col("known.imdb_rating").alias("as_of_rating"),
            col("known.imdb_vote_count").alias("as_of_votes"),
            col("known.rated_at").alias("rated_at"),
            latest_rating.alias("latest_rating"),
            (~col("known.imdb_rating").eqNullSafe(latest_rating)).alias("restated"),
        )
    )


def compare_rating_sources(snapshots: DataFrame) -> DataFrame:
    """Compare feed scores with catalog ratings by media type and the vote count's order of magnitude."""
    score = col("tmdb_vote_average")
    rating = col("imdb_rating")
    vote_digits = length(col("tmdb_vote_count").cast("string"))
    has_variance = (F.min(score) < F.max(score)) & (F.min(rating) < F.max(rating))
    pearson = try_divide(
        covar_pop(score, rating), stddev_pop(score) * stddev_pop(rating)
    )
    return (
        get_latest_titles(snapshots)
        .filter(score.isNotNull() & rating.isNotNull() & (col("tmdb_vote_count") > 0))
        .groupBy(
            media_type_or_unknown(),
            F.pow(lit(10), vote_digits - 1).cast("int").alias("vote_band"),
        )
        .agg(
            count("*").alias("title_count"),
            avg(score).alias("avg_tmdb_score"),
            avg(rating).alias("avg_imdb_rating"),
            avg(F.abs(score - rating)).alias("mean_abs_gap"),
            when(has_variance, pearson).alias("correlation"),
        )
    )
