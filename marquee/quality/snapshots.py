"""Data quality checks on the daily snapshots."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    concat_ws,
    count_if,
    explode,
    lit,
    sequence,
    struct,
    when,
)

from marquee.functions.media import TV
from marquee.functions.text import is_non_empty
from marquee.operators.calendar import collect_dates, filter_by_dates
from marquee.schemas import SNAPSHOT_KEY
from marquee.scratch import materialize_with_metrics

# Columns compared for drift. Popularity and vote counts are excluded because they change hourly.
DESCRIPTIVE_COLUMNS = (
    "media_type",
    "imdb_id",
    "title",
    "release_year",
    "runtime_minutes",
    "genres",
    "networks",
    "imdb_rating",
)


def compute_coverage(snapshots: DataFrame) -> DataFrame:
    """Count the titles with each enrichment per day, filling gaps in the date range with zeros."""
    is_show = col("media_type") == TV
    conditions = {
        "title_count": lit(True),
        "with_imdb_id": is_non_empty(col("imdb_id")),
        "with_genres": is_non_empty(col("genres")),
        "with_rating": col("imdb_rating").isNotNull(),
        "with_year": col("release_year").isNotNull(),
        "with_popularity": col("popularity").isNotNull(),
        "tv_count": is_show,
        "tv_with_networks": is_show & is_non_empty(col("networks")),
    }
    counts = snapshots.groupBy("snapshot_date").agg(
        *(count_if(condition).alias(name) for name, condition in conditions.items())
    )
    date_range = sequence(F.min("snapshot_date"), F.max("snapshot_date"))
    date_spine = snapshots.agg(date_range.alias("days")).select(
        explode("days").alias("snapshot_date")
    )
    return date_spine.join(broadcast(counts), "snapshot_date", "left").fillna(
        0, list(conditions)
    )


def detect_drift(
    archive: DataFrame,
    rebuilt: DataFrame,
    compare_columns: Sequence[str] = DESCRIPTIVE_COLUMNS,
) -> DataFrame:
    """Return the titles that publishing `rebuilt` would add, remove or change, on dates present in both inputs."""
    rebuilt, metrics = materialize_with_metrics(
        filter_by_dates(rebuilt, collect_dates(archive)).select(
            *SNAPSHOT_KEY, *compare_columns
        ),
        "rebuilt",
        dates=collect_set("snapshot_date"),
    )
    old = filter_by_dates(archive, metrics["dates"]).select(
        *SNAPSHOT_KEY, struct(*compare_columns).alias("old")
    )
    new = rebuilt.select(*SNAPSHOT_KEY, struct(*compare_columns).alias("new"))
    changed_columns = concat_ws(
        ",",
        *(
            when(~col("old")[name].eqNullSafe(col("new")[name]), name)
            for name in compare_columns
        )
    )
    change_type = (
        when(col("old").isNull(), "added")
        .when(col("new").isNull(), "removed")
        .when(changed_columns != "", "changed")
    )
    return (
        old.join(new, list(SNAPSHOT_KEY), "full")
        .withColumn("change_type", change_type)
        .filter(col("change_type").isNotNull())
        .withColumn(
            "changed_columns", when(col("change_type") == "changed", changed_columns)
        )
        .drop("old", "new")
    )
