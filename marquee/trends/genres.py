"""Genre and per-genre network analyses. Unlike in the daily metrics, repeated names in a list are deduplicated."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    try_divide,
    unix_date,
    when,
)

from marquee.functions.media import MOVIE
from marquee.functions.text import distinct_names
from marquee.metrics.scorecards import (
    explode_names,
    filter_tv_shows,
    filter_by_min_count,
)
from marquee.operators.joins import lookup_join
from marquee.operators.ranking import median_of_ranked, rank_within
from marquee.scratch import materialize, materialize_with_metrics
from marquee.snapshot.titles import get_latest_titles

DAYS_PER_WEEK = 7

# Log2 of the number of HyperLogLog registers; gives a standard error below 1%.
SKETCH_PRECISION = 14


def _parse_distinct_genres() -> Column:
    return distinct_names(col("genres"))


def _explode_rolling_window(daily_df: DataFrame, days: int) -> DataFrame:
    """Replicate each row for its own date and the next `days` dates, with the day offset in `age`."""
    exploded_df = daily_df.withColumn("age", explode(sequence(lit(0), lit(days))))
    return exploded_df.withColumn(
        "snapshot_date", date_add("snapshot_date", col("age"))
    )


def momentum(snapshots: DataFrame) -> DataFrame:
    """Compare each genre's share of daily popularity with its share over the previous seven days."""
    genre_popularity = col("attention")
    is_current_day = col("age") == 0
    daily_df = (
        snapshots.filter(col("popularity") > 0)
        .groupBy("snapshot_date", "genres")
        .agg(F.sum("popularity").alias("popularity"))
        .withColumn("names", _parse_distinct_genres())
        .withColumn("genre", explode("names"))
        .groupBy("snapshot_date", "genre")
        .agg(F.sum(col("popularity") / size("names")).alias("attention"))
    )
    rolling_df = _explode_rolling_window(daily_df, DAYS_PER_WEEK)
    current_sum = F.sum(when(is_current_day, genre_popularity))
    prior_sum = F.sum(when(~is_current_day, genre_popularity))
    totals_df = rolling_df.groupBy("snapshot_date").agg(
        current_sum.alias("all_now"), prior_sum.alias("all_before")
    )
    current_share = col("now") / col("all_now")
    prior_share = coalesce("before", lit(0.0)) / col("all_before")
    return (
        rolling_df.groupBy("snapshot_date", "genre")
        .agg(current_sum.alias("now"), prior_sum.alias("before"))
        .filter(col("now").isNotNull())
        .join(broadcast(totals_df), "snapshot_date")
        .select(
            "snapshot_date",
            "genre",
            current_share.alias("attention_share"),
            prior_share.alias("prior_share"),
            try_divide(current_share, prior_share).alias("momentum"),
        )
    )


def compute_pair_affinity(snapshots: DataFrame) -> DataFrame:
    """Compute the co-occurrence count, lift and vote-weighted IMDb rating of each genre pair.

    Titles are pre-aggregated by genre list, and pairs are generated from each distinct list, which
    avoids a self-join on titles.
    """
    votes = col("imdb_vote_count")
    genre_sets_df, metrics = materialize_with_metrics(
        get_latest_titles(snapshots)
        .groupBy(sort_array(_parse_distinct_genres()).alias("names"))
        .agg(
            count("*").alias("titles"),
            F.sum(coalesce("imdb_rating", lit(0.0)) * votes).alias("points"),
            F.sum(votes).alias("votes"),
        ),
        "genre-blends",
        tagged=F.sum(when(size("names") > 0, col("titles"))),
    )
    exploded_df = genre_sets_df.select(
        "*", posexplode("names").alias("index", "genre_a")
    )
    genre_counts_df = exploded_df.groupBy("genre_a").agg(
        F.sum("titles").cast("double").alias("size_a")
    )
    pairs_df = filter_by_min_count(
        exploded_df.withColumn(
            "genre_b", explode(F.slice("names", col("index") + 2, size("names")))
        )
        .groupBy("genre_a", "genre_b")
        .agg(
            F.sum("titles").alias("title_count"),
            when(F.sum("votes") > 0, try_divide(F.sum("points"), F.sum("votes"))).alias(
                "rating"
            ),
        )
    )
    joined_df = lookup_join(
        lookup_join(pairs_df, genre_counts_df, ["genre_a"]),
        genre_counts_df.toDF("genre_b", "size_b"),
        ["genre_b"],
    )
    lift = (
        col("title_count")
        * float(metrics["tagged"] or 0)
        / (col("size_a") * col("size_b"))
    )
    return joined_df.select(
        "genre_a",
        "genre_b",
        "title_count",
        lift.alias("lift"),
        col("rating").alias("weighted_imdb_rating"),
    )


def compute_network_shares(snapshots: DataFrame) -> DataFrame:
    """Compute each network's share of a genre's TV popularity and the genre's Herfindahl-Hirschman index."""
    network_totals_df = materialize(
        filter_tv_shows(snapshots)
        .filter(col("popularity") > 0)
        .groupBy("tmdb_id", "genres", "networks")
        .agg(F.sum("popularity").alias("popularity"))
        .withColumn("carriers", distinct_names(col("networks")))
        .withColumn("genre", explode(_parse_distinct_genres()))
        .withColumn("network", explode("carriers"))
        .groupBy("genre", "network")
        .agg(
            count_distinct("tmdb_id").alias("title_count"),
            F.sum(col("popularity") / size("carriers")).alias("attention"),
        ),
        "network-attention",
    )
    network_popularity = col("attention")
    genre_total = col("total")
    genre_totals_df = network_totals_df.groupBy("genre").agg(
        F.sum(network_popularity).alias("total"),
        F.sum(network_popularity * network_popularity).alias("squares"),
    )
    return lookup_join(network_totals_df, genre_totals_df, ["genre"]).select(
        "genre",
        "network",
        "title_count",
        (network_popularity / genre_total).alias("attention_share"),
        (col("squares") / genre_total / genre_total).alias("concentration"),
    )


def box_office(snapshots: DataFrame) -> DataFrame:
    """Compare budget and revenue by genre, using each movie's latest row in which both are positive."""
    budget = col("budget")
    revenue = col("revenue")
    movies_df = get_latest_titles(
        snapshots.filter((col("media_type") == MOVIE) & (budget > 0) & (revenue > 0))
    )
    movie_genres_df = movies_df.select(
        "tmdb_id",
        budget,
        revenue,
        (revenue / budget).alias("multiple"),
        explode(_parse_distinct_genres()).alias("genre"),
    )
    return filter_by_min_count(
        rank_within(materialize(movie_genres_df, "box-office"), ["genre"], "multiple")
        .groupBy("genre")
        .agg(
            count("*").alias("title_count"),
            F.sum(budget).alias("total_budget"),
            F.sum(revenue).alias("total_revenue"),
            median_of_ranked("multiple").alias("median_multiple"),
            (count_if(revenue > budget) / count("*")).alias("profitable_share"),
        )
    )


def estimate_distinct_titles(snapshots: DataFrame) -> DataFrame:
    """Estimate each genre's distinct title count per day and over a trailing seven-day window.

    One HyperLogLog sketch is built per date and genre; weekly estimates are unions of the daily sketches.
    """
    week_window = (
        Window.partitionBy("genre")
        .orderBy(unix_date("snapshot_date"))
        .rangeBetween(1 - DAYS_PER_WEEK, 0)
    )
    return (
        explode_names(snapshots, "genres", "genre")
        .groupBy("snapshot_date", "genre")
        .agg(hll_sketch_agg("tmdb_id", SKETCH_PRECISION).alias("sketch"))
        .select(
            "snapshot_date",
            "genre",
            hll_sketch_estimate("sketch").alias("titles_day"),
            hll_sketch_estimate(hll_union_agg("sketch").over(week_window)).alias(
                "titles_week"
            ),
        )
    )
