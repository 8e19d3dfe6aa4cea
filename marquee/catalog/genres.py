"""Impute genres for titles without details, using the genre ids that the feed provides for every title."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    desc,
    inline,
    posexplode_outer,
    sort_array,
    struct,
    trim,
)

from marquee.functions.json_fields import parse_list
from marquee.functions.text import NAME_SEPARATOR
from marquee.operators.joins import lookup_join
from marquee.operators.ranking import top_per_group
from marquee.schemas import SNAPSHOT_KEY
from marquee.snapshot.titles import get_daily_details, get_daily_trending, with_details


def build_genre_lookup(details_df: DataFrame) -> DataFrame:
    """Return the most frequent name per `genre_id` in the detail records. Each distinct list is parsed only once."""
    exploded_genres = inline(parse_list(col("genres"), "struct<id:bigint,name:string>"))
    name_counts_df = (
        details_df.groupBy("genres")
        .count()
        .select("count", exploded_genres)
        .select("count", col("id").alias("genre_id"), trim("name").alias("name"))
        .filter(col("genre_id").isNotNull() & (col("name") != ""))
        .groupBy("genre_id", "name")
        .agg(F.sum("count").alias("uses"))
    )
    return top_per_group(
        name_counts_df, ["genre_id"], [desc("uses"), "name"], 1
    ).select("genre_id", "name")


def impute_genres(trending_df: DataFrame, details_df: DataFrame) -> DataFrame:
    """Return imputed genres and the count of unmapped genre ids for each snapshot row with no genres."""
    missing_df = with_details(
        get_daily_trending(trending_df), get_daily_details(details_df)
    ).filter(col("genres") == "")
    exploded_ids = posexplode_outer(parse_list(col("genre_ids"), "bigint")).alias(
        "position", "genre_id"
    )
    ordered_names = sort_array(collect_list(struct("position", "name")))["name"]
    return (
        lookup_join(
            missing_df.select(*SNAPSHOT_KEY, exploded_ids),
            build_genre_lookup(details_df),
            ["genre_id"],
        )
        .groupBy(*SNAPSHOT_KEY)
        .agg(
            array_join(ordered_names, NAME_SEPARATOR).alias("genres"),
            (count("position") - count("name")).cast("int").alias("unknown_ids"),
        )
    )
