"""Attribution of day-over-day genre rating changes. Genre occurrences are counted as in the genre table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    explode,
    first,
    lit,
    min_by,
    struct,
    when,
    zeroifnull,
)

from marquee.functions.scoring import weighted_rating
from marquee.metrics.scorecards import explode_names, filter_by_min_count
from marquee.operators.joins import lookup_join
from marquee.scratch import materialize

GENRE_DAY_KEY = ["snapshot_date", "genre"]


def _compute_genre_rating_changes(title_genres_df: DataFrame) -> DataFrame:
    """Return the current and previous day's rating and vote total for genres rated on both days."""
    genre_stats_df = title_genres_df.groupBy(*GENRE_DAY_KEY).agg(
        count("*").alias("title_count"),
        weighted_rating().alias("rating"),
        F.sum("imdb_vote_count").alias("total"),
    )
    ratings_df = materialize(
        filter_by_min_count(genre_stats_df).filter("rating IS NOT NULL"),
        "genre-ratings",
    )
    previous_day_df = ratings_df.selectExpr(
        "snapshot_date + 1 AS snapshot_date",
        "genre",
        "rating AS previous_rating",
        "total AS total_before",
    )
    return ratings_df.selectExpr(*GENRE_DAY_KEY, "rating", "total AS total_after").join(
        previous_day_df, GENRE_DAY_KEY
    )


def _align_consecutive_days(title_genres_df: DataFrame) -> DataFrame:
    """Pivot each title's rating and votes per genre into `before` and `after` columns, null on days it is absent."""
    day_offset = col("days_later")
    exploded_df = title_genres_df.withColumn("days_later", explode(lit([0, 1])))
    agg_exprs = []
    for period, is_in_period in (
        ("before", day_offset == 1),
        ("after", day_offset == 0),
    ):
        agg_exprs.append(
            F.max(when(is_in_period, zeroifnull("imdb_rating"))).alias(
                f"rating_{period}"
            )
        )
        agg_exprs.append(
            F.sum(when(is_in_period, zeroifnull("imdb_vote_count"))).alias(
                f"votes_{period}"
            )
        )
    return exploded_df.groupBy(
        date_add("snapshot_date", day_offset).alias("snapshot_date"), "genre", "tmdb_id"
    ).agg(*agg_exprs)


def _compute_rating_contribution(period: str) -> Column:
    """Return a title's deviation from its genre's previous rating, weighted by its vote share in `period`."""
    weighted_deviation = col(f"votes_{period}") * (
        col(f"rating_{period}") - col("previous_rating")
    )
    return zeroifnull(weighted_deviation / col(f"total_{period}"))


def compute_rating_drivers(snapshots: DataFrame) -> DataFrame:
    """Break down each genre's day-over-day rating change by departures, holdovers and arrivals.

    The two holdover ratings isolate the change among titles present on both days. The driver is the title whose
    contribution to the genre rating changed most, with ties broken by lowest `tmdb_id`.
    """
    title_genres_df = explode_names(snapshots, "genres", "genre")
    present_before = col("votes_before").isNotNull()
    present_after = col("votes_after").isNotNull()
    holdover_votes = {
        f"held_{period}": when(present_before & present_after, col(f"votes_{period}"))
        for period in ("before", "after")
    }
    contribution_change = F.round(
        F.abs(
            _compute_rating_contribution("after")
            - _compute_rating_contribution("before")
        ),
        9,
    )
    return (
        lookup_join(
            _align_consecutive_days(title_genres_df),
            _compute_genre_rating_changes(title_genres_df),
            GENRE_DAY_KEY,
            "inner",
        )
        .withColumns(holdover_votes)
        .groupBy(*GENRE_DAY_KEY, "previous_rating")
        .agg(
            weighted_rating("rating_before", "held_before").alias(
                "holdover_rating_before"
            ),
            weighted_rating("rating_after", "held_after").alias(
                "holdover_rating_after"
            ),
            first("rating").alias("rating"),
            count_if(~present_after).alias("departures"),
            count_if(present_before & present_after).alias("holdovers"),
            count_if(~present_before).alias("arrivals"),
            min_by("tmdb_id", struct(-contribution_change, "tmdb_id")).alias(
                "driver_tmdb_id"
            ),
        )
    )
