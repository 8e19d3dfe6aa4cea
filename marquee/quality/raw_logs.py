"""Data quality checks on the raw logs, and field extraction from their stored JSON."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    bool_or,
    col,
    count,
    count_if,
    from_json,
    json_object_keys,
    lit,
    map_filter,
    map_keys,
    max_by,
    posexplode_outer,
    struct,
    when,
    zeroifnull,
)

from marquee.functions.dates import ntz_to_date
from marquee.functions.json_fields import parse_object
from marquee.functions.media import MOVIE, TV, is_movie_or_show, media_type_or_unknown
from marquee.operators.joins import lookup_join
from marquee.operators.keys import find_key_violations
from marquee.operators.latest import latest_per_key
from marquee.scratch import materialize
from marquee.snapshot.titles import BY_RECORD_TEXT, get_latest_per_day

RECENCY_COLUMNS = ("ingested_at", *BY_RECORD_TEXT)


def find_key_violations_per_load(
    raw_log: DataFrame, table_name: str, id_column: str
) -> DataFrame:
    """Return the ids that are null or duplicated within a single load of a raw log."""
    return find_key_violations(raw_log, ["ingested_at", id_column]).select(
        lit(table_name).alias("table_name"),
        "ingested_at",
        col(id_column).cast("string").alias("key_value"),
        "problem",
        "row_count",
    )


def extract_raw_fields(
    trending: DataFrame, field_types: Mapping[str, str]
) -> DataFrame:
    """Extract fields from the raw JSON of the latest row per id and day.

    `field_types` maps field names to Spark types. Rows are deduplicated before parsing. A field is null
    in records ingested before the feed added it.
    """
    record = parse_object(
        col("raw_json"),
        ", ".join(f"{name} {dtype}" for name, dtype in field_types.items()),
    )
    parsed = get_latest_per_day(trending).withColumn("record", record)
    return parsed.select(
        "snapshot_date", "tmdb_id", *(f"record.{name}" for name in field_types)
    )


def profile_field_presence(trending: DataFrame) -> DataFrame:
    """Return presence and null counts per top-level JSON field, day and media type, with first-seen dates.

    There are few distinct record schemas, so records are pre-aggregated by schema before the fields are
    exploded. Values are parsed only when the JSON text contains "null".
    """
    json_map = from_json("raw_json", "map<string,string>")
    null_fields = map_keys(map_filter(json_map, lambda _, value: value.isNull()))
    schema_counts = trending.groupBy(
        ntz_to_date("ingested_at").alias("ingest_date"),
        media_type_or_unknown(),
        json_object_keys("raw_json").alias("fields"),
        when(col("raw_json").contains("null"), null_fields).alias("null_fields"),
    ).count()

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    # Count each record at its first field (or once if it has no fields) to avoid a second scan.
    field_counts = (
        schema_counts.select(
            "*",
            posexplode_outer(array_distinct("fields")).alias("position", "field_name"),
        )
        .groupBy("ingest_date", "media_type", "field_name")
        .agg(
            F.sum("count").alias("present_rows"),
            count_rows_where(array_contains("null_fields", col("field_name"))).alias(
                "null_rows"
            ),
            count_rows_where(zeroifnull("position") == 0).alias("records"),
        )
    )
    total_records = F.sum("records").over(
        Window.partitionBy("ingest_date", "media_type")
    )
    first_date = F.min("ingest_date").over(
        Window.partitionBy("media_type", "field_name")
    )
    return (
        field_counts.withColumn("present_share", col("present_rows") / total_records)
        .filter(col("field_name").isNotNull())
        .withColumn("first_date", first_date)
        .drop("records")
    )


def reconcile_rows(trending: DataFrame) -> DataFrame:
    """Break down each day's raw row count into null-id, superseded, untitled and snapshot rows."""
    per_id = trending.groupBy(
        "tmdb_id", ntz_to_date("ingested_at").alias("snapshot_date")
    ).agg(
        count("*").alias("rows"),
        max_by(col("title").isNotNull(), struct(*RECENCY_COLUMNS)).alias("titled"),
    )
    has_id = col("tmdb_id").isNotNull()
    row_count = col("rows")
    return per_id.groupBy("snapshot_date").agg(
        F.sum(row_count).alias("raw_rows"),
        F.sum(when(has_id, 0).otherwise(row_count)).alias("null_id_rows"),
        F.sum(when(has_id, row_count - 1).otherwise(0)).alias("superseded_rows"),
        count_if(has_id & ~col("titled")).alias("untitled_rows"),
        count_if(has_id & col("titled")).alias("snapshot_rows"),
    )


def find_id_collisions(trending: DataFrame) -> DataFrame:
    """Return ids used by both a movie and a show, with each latest title and the number of days both appear.

    A first pass over three narrow columns finds the colliding ids, so only their rows are ordered by raw JSON.
    """
    movies_and_shows = trending.filter(is_movie_or_show() & (col("tmdb_id") != 0))
    is_movie = col("media_type") == MOVIE
    colliding_ids = materialize(
        movies_and_shows.groupBy("tmdb_id", ntz_to_date("ingested_at"))
        .agg(bool_or(is_movie).alias("movie"), bool_or(~is_movie).alias("show"))
        .groupBy("tmdb_id")
        .agg(
            (bool_or("movie") & bool_or("show")).alias("collides"),
            count_if(col("movie") & col("show")).alias("shared_days"),
        )
        .filter("collides"),
        "colliding-ids",
    )

    def pivot_title(media_type: str) -> Column:
        return F.max(when(col("media_type") == media_type, col("title"))).alias(
            f"{media_type}_title"
        )

    colliding_rows = lookup_join(
        movies_and_shows, colliding_ids, ["tmdb_id"], "inner"
    ).withColumn("titled", col("title").isNotNull())
    return (
        latest_per_key(
            colliding_rows, ["tmdb_id", "media_type"], ["titled", *RECENCY_COLUMNS]
        )
        .groupBy("tmdb_id")
        .agg(
            pivot_title(MOVIE),
            pivot_title(TV),
            F.max("shared_days").alias("shared_days"),
        )
    )
