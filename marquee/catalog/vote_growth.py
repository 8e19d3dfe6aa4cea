"""Measure whether trending correlates with engagement by comparing vote growth with similar non-trending titles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, floor, lit, try_divide, when

from marquee.operators.joins import lookup_join
from marquee.operators.ranking import running_total
from marquee.scratch import materialize

PEER_GROUP_COLUMNS = ["title_type", "decade", "vote_digits"]


def _compute_vote_gains(
    catalog_df: DataFrame, ratings_log_df: DataFrame, details_log_df: DataFrame
) -> DataFrame:
    """Return peer group, vote gain and `trended` for titles with a start year and votes in the first and last loads."""
    ingested_at = col("ingested_at")
    first_ts, last_ts = (
        lit(ts).cast("timestamp_ntz")
        for ts in ratings_log_df.agg(
            F.min(ingested_at).cast("string"), F.max(ingested_at).cast("string")
        ).first()
    )
    votes_df = (
        ratings_log_df.filter(
            ingested_at.isin(first_ts, last_ts) & (first_ts < last_ts)
        )
        .groupBy("tconst")
        .agg(
            F.max(when(ingested_at == first_ts, col("num_votes"))).alias("start_votes"),
            F.max(when(ingested_at == last_ts, col("num_votes")))
            .cast("bigint")
            .alias("end_votes"),
        )
    )
    trending_df = details_log_df.select(
        col("imdb_id").alias("tconst"), lit(True).alias("trended")
    ).distinct()
    titles_df = catalog_df.select(
        "tconst", "title_type", floor(col("start_year") / 10).alias("decade")
    )
    return (
        titles_df.join(votes_df, "tconst")
        .dropna()
        .join(trending_df, "tconst", "left")
        .selectExpr(
            "tconst",
            "title_type",
            "decade",
            "length(CAST(abs(CAST(start_votes AS bigint)) AS string)) AS vote_digits",
            "start_votes",
            "end_votes - start_votes AS votes_gained",
            "trended IS NOT NULL AS trended",
        )
    )


def compute_vote_growth(
    catalog_df: DataFrame, ratings_log_df: DataFrame, details_log_df: DataFrame
) -> DataFrame:
    """Compare each trending title's vote gain between the first and last loads with that of its peers.

    Peers are titles that never trended and have the same type, decade and number of digits in their initial vote
    count. The exact median and each title's percentile rank come from a histogram of peer gains, which avoids a
    pairwise join. Ties count as half in `outgrown_share`. Returns no rows if there are fewer than two loads.
    """
    gains_df = materialize(
        _compute_vote_gains(catalog_df, ratings_log_df, details_log_df), "vote-gains"
    )
    counts_df = gains_df.groupBy(*PEER_GROUP_COLUMNS, "votes_gained").agg(
        count_if(~col("trended")).alias("peers")
    )
    cumulative_df = running_total(
        materialize(counts_df, "gain-counts"),
        PEER_GROUP_COLUMNS,
        "votes_gained",
        "peers",
    )
    cumulative_df = materialize(cumulative_df, "gain-ranks")
    median_bounds = (
        F.min(
            when(
                expr(f"group_total > 0 AND running_total >= {rank_expr}"),
                col("votes_gained"),
            )
        )
        for rank_expr in ("(group_total + 1) div 2", "group_total div 2 + 1")
    )
    medians_df = cumulative_df.groupBy(*PEER_GROUP_COLUMNS).agg(
        (sum(median_bounds) / 2).alias("peer_median_gain")
    )
    ranked_df = lookup_join(
        gains_df.filter("trended"), cumulative_df, [*PEER_GROUP_COLUMNS, "votes_gained"]
    )
    return lookup_join(ranked_df, medians_df, PEER_GROUP_COLUMNS).select(
        "tconst",
        "start_votes",
        "votes_gained",
        col("group_total").alias("peer_count"),
        "peer_median_gain",
        try_divide(col("running_total") - col("peers") / 2, "group_total").alias(
            "outgrown_share"
        ),
    )
