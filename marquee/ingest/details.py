"""Title details ingestion: join trending records to landed API responses on the request path."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    get,
    lit,
    nullifzero,
    when,
)

from marquee.functions.dates import ntz_to_date
from marquee.functions.json_fields import (
    default_if_absent,
    is_object,
    parse_object,
    append_string_field,
)
from marquee.functions.media import MOVIE, TV, is_movie_or_show
from marquee.ingest.lineage import DETAILS_SOURCE, add_lineage_columns
from marquee.operators.joins import lookup_join
from marquee.operators.latest import latest_per_key
from marquee.operators.parsing import with_columns_no_pushdown

HTTP_OK = 200
LATEST_FETCH_ORDER = ("fetched_at", "response_id")
MEDIA_TYPE_TAG = "_media_type"

# `genres` and `networks` are read as strings because the raw table stores them as JSON. Whitespace is not preserved.
DETAIL_FIELDS = """
    id bigint, external_ids struct<imdb_id:string>, runtime int, episode_run_time array<int>,
    revenue bigint, budget bigint, genres string, networks string
"""


def request_path(media_type_col: str) -> Column:
    """Build the API request path for the details of `tmdb_id`."""
    return concat(lit("/"), media_type_col, lit("/"), col("tmdb_id").cast("string"))


def runtime_minutes(detail: Column) -> Column:
    """Return the movie runtime, falling back to a show's first listed episode runtime if it is null or 0."""
    return coalesce(nullifzero(detail["runtime"]), get(detail["episode_run_time"], 0))


def normalize_details(df: DataFrame, json_col: str) -> DataFrame:
    """Flatten the detail record in `json_col` into columns and add a `readable` flag for valid JSON objects."""
    detail = col("detail")
    detail_columns = {
        "readable": is_object(col(json_col), detail),
        "tmdb_id": detail["id"],
        "imdb_id": detail["external_ids"]["imdb_id"],
        "runtime": runtime_minutes(detail),
        "revenue": detail["revenue"],
        "budget": detail["budget"],
        "genres": coalesce(detail["genres"], lit("[]")),
        "networks": coalesce(detail["networks"], lit("[]")),
    }
    parsed_df = df.withColumn("detail", parse_object(col(json_col), DETAIL_FIELDS))
    return parsed_df.withColumns(detail_columns).drop("detail")


def build_detail_requests(records_df: DataFrame) -> DataFrame:
    """Build a request for each trending movie or show that has an id. A missing media type defaults to movie."""
    raw_json = col("raw_json")
    record = col("record")
    media_type = default_if_absent(
        record["media_type"], raw_json, "media_type", lit(MOVIE)
    )
    parsed_df = records_df.withColumn(
        "record", parse_object(raw_json, "id bigint, media_type string")
    )
    return (
        with_columns_no_pushdown(
            parsed_df, {"media_type": media_type, "tmdb_id": record["id"]}
        )
        .filter(is_movie_or_show() & (col("tmdb_id") != 0))
        .withColumns(
            {
                "pull_date": ntz_to_date("pulled_at"),
                "request_path": request_path("media_type"),
            }
        )
        .drop("raw_json", "record", "tmdb_id")
    )


def join_responses(requests_df: DataFrame, responses_df: DataFrame) -> DataFrame:
    """Join each request to the latest response for its path and date, setting `reason` if the lookup failed."""
    dated_df = responses_df.withColumn("pull_date", ntz_to_date("fetched_at"))
    latest_df = normalize_details(
        latest_per_key(dated_df, ["request_path", "pull_date"], LATEST_FETCH_ORDER),
        "body",
    )
    failure_reason = (
        when(col("response_id").isNull(), "no_response")
        .when(~col("http_status").eqNullSafe(HTTP_OK), "http_error")
        .when(~col("readable"), "bad_body")
    )
    return lookup_join(
        requests_df, latest_df, ["request_path", "pull_date"]
    ).withColumn("reason", failure_reason)


def build_raw_detail_rows(joined_df: DataFrame) -> DataFrame:
    """Build raw details table rows from the successful requests in the output of `join_responses`."""
    tagged_json = append_string_field(col("body"), MEDIA_TYPE_TAG, col("media_type"))
    successful_df = joined_df.filter(col("reason").isNull()).withColumn(
        "raw_json", tagged_json
    )
    return add_lineage_columns(successful_df, col("pulled_at"), DETAILS_SOURCE)


def failed_lookups(joined_df: DataFrame) -> DataFrame:
    """Return the failed request paths from `join_responses` to retry, with skipped record counts per day."""
    return (
        joined_df.filter(col("reason").isNotNull())
        .groupBy("pull_date", "request_path", "reason", "http_status")
        .agg(count("*").alias("skipped_records"))
    )


def look_up_details(titles_df: DataFrame, responses_df: DataFrame) -> DataFrame:
    """Return the latest valid detail record across all dates for each distinct key in `titles_df`.

    Any `media_type` other than movie is looked up as a TV show.
    """
    lookup_type = when(col("media_type") == MOVIE, MOVIE).otherwise(TV)
    keys_df = titles_df.select(lookup_type.alias("lookup_type"), "tmdb_id").distinct()
    details_df = normalize_details(
        responses_df.filter(col("http_status") == HTTP_OK), "body"
    )
    detail_cols = ["fetched_at", "imdb_id", "runtime", "revenue", "budget"]
    latest_valid_df = latest_per_key(
        details_df, ["request_path"], ["readable", *LATEST_FETCH_ORDER]
    ).filter("readable")
    return (
        keys_df.withColumn("request_path", request_path("lookup_type"))
        .join(
            latest_valid_df.select("request_path", *detail_cols), "request_path", "left"
        )
        .select(
            "lookup_type",
            "tmdb_id",
            col("fetched_at").isNotNull().alias("found"),
            *detail_cols
        )
    )
