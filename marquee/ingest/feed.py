"""Paginated trending feed ingestion: group pages into pulls, explode their records and build raw rows."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    element_at,
    first,
    flatten,
    least,
    lit,
    posexplode,
    size,
    struct,
    transform,
    when,
)

from marquee.functions.dates import ntz_to_date
from marquee.functions.json_fields import (
    default_if_absent,
    finite_or_null,
    format_number_list,
    parse_object,
    parse_object_or_null,
)
from marquee.functions.media import UNKNOWN
from marquee.functions.text import first_non_empty
from marquee.ingest.lineage import TRENDING_SOURCE, add_lineage_columns

# The chart consists of the first five pages of a pull; later pages are ignored.
CHART_PAGES = 5

# Records are first read as JSON strings, so fields outside the current schema are preserved for replay.
PAGE_FIELDS = "total_pages int, results array<string>"
RECORD_FIELDS = """
    id bigint, media_type string, overview string, popularity double, vote_average double, vote_count int,
    genre_ids array<bigint>, title string, original_title string, release_date string,
    name string, original_name string, first_air_date string
"""


@dataclass(frozen=True)
class Feed:
    """The chart to load, identified by media type (`all`, `movie` or `tv`) and time window (`day` or `week`)."""

    media: str = "all"
    window: str = "day"

    def selects(self) -> Column:
        """Return a filter condition matching the pages of this chart."""
        return (col("feed_media") == self.media) & (col("feed_window") == self.window)


def parse_pages(pages_df: DataFrame, feed: Feed = Feed()) -> DataFrame:
    """Parse each page of `feed` into its `records`, an error code (`defect`) and a last-page flag (`ends_pull`)."""
    body = col("body")
    parsed = col("parsed")
    page_no = col("page_no")
    page_error = when(body.isNull(), "null_page").when(
        parsed.isNull(), "unparsable_page"
    )
    records = coalesce(parsed["results"], array())
    last_page_no = least(coalesce(parsed["total_pages"], lit(1)), lit(CHART_PAGES))
    return (
        pages_df.filter(feed.selects())
        .withColumn("parsed", parse_object_or_null(body, PAGE_FIELDS))
        .withColumn("defect", page_error)
        .select(
            "pull_id",
            "pulled_at",
            "page_no",
            "defect",
            (
                col("defect").isNotNull()
                | (size(records) == 0)
                | (page_no >= last_page_no)
            ).alias("ends_pull"),
            records.alias("records"),
        )
    )


def assemble_pulls(pages_df: DataFrame, feed: Feed = Feed()) -> DataFrame:
    """Return one row per pull with its last `page_no` and either its ordered `records` or a failure `reason`.

    Each page number has its own aggregate, so partial aggregation deduplicates pages before the shuffle and
    no group holds more than five pages.
    """
    page_struct = struct("defect", "ends_pull", "records")
    page_aggs = [
        first(when(col("page_no") == page_no, page_struct), ignorenulls=True)
        for page_no in range(1, CHART_PAGES + 1)
    ]
    stop_flags = transform("pages", lambda page: page.isNull() | page["ends_pull"])
    last_page = element_at("pages", col("page_no"))
    records = flatten(F.slice("pages.records", 1, col("page_no")))
    return (
        parse_pages(pages_df, feed)
        .groupBy("pull_id", "pulled_at")
        .agg(array(*page_aggs).alias("pages"))
        .withColumn("page_no", array_position(stop_flags, True).cast("int"))
        .withColumn(
            "reason",
            when(last_page.isNull(), "missing_page").otherwise(last_page["defect"]),
        )
        .withColumn("records", when(col("reason").isNull(), records))
        .drop("pages")
    )


def failed_pulls(pulls_df: DataFrame) -> DataFrame:
    """Return the failed pulls with the failing page number and reason."""
    failed_df = pulls_df.filter(col("reason").isNotNull())
    return failed_df.select(
        ntz_to_date("pulled_at").alias("pull_date"), "pull_id", "page_no", "reason"
    )


def explode_pull_records(pulls_df: DataFrame) -> DataFrame:
    """Explode pulls into one `raw_json` row per record, numbered from 1 within each pull."""
    exploded_df = pulls_df.select(
        "pull_id", "pulled_at", posexplode("records").alias("index", "raw_json")
    )
    return exploded_df.select(
        "pull_id", (col("index") + 1).alias("record_no"), "pulled_at", "raw_json"
    )


def normalize_trending(records_df: DataFrame) -> DataFrame:
    """Add columns that normalize the movie and TV records in `raw_json` to a common schema."""
    raw_json = col("raw_json")
    record = col("record")
    genre_ids = default_if_absent(record["genre_ids"], raw_json, "genre_ids", array())
    columns = {
        "media_type": default_if_absent(
            record["media_type"], raw_json, "media_type", lit(UNKNOWN)
        ),
        "tmdb_id": record["id"],
        "title": first_non_empty(record["title"], record["name"]),
        "original_title": first_non_empty(
            record["original_title"], record["original_name"]
        ),
        "overview": record["overview"],
        "popularity": finite_or_null(record["popularity"]),
        "vote_average": finite_or_null(record["vote_average"]),
        "vote_count": record["vote_count"],
        "release_date": first_non_empty(
            record["release_date"], record["first_air_date"]
        ),
        "genre_ids": format_number_list(genre_ids),
    }
    return (
        records_df.withColumn("record", parse_object(raw_json, RECORD_FIELDS))
        .withColumns(columns)
        .drop("record")
    )


def build_raw_trending_rows(records_df: DataFrame) -> DataFrame:
    """Build raw trending table rows from the output of `explode_pull_records`."""
    return add_lineage_columns(
        normalize_trending(records_df), col("pulled_at"), TRENDING_SOURCE
    )
