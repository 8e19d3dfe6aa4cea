"""Chart-level analyses: turnover, weekly rankings, cohort retention, top gainers and rollups by title age."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count_distinct,
    date_add,
    date_sub,
    datediff,
    desc,
    explode,
    expr,
    first,
    lag,
    lit,
    map_from_entries,
    max_by,
    sequence,
    struct,
    try_divide,
    try_element_at,
    when,
    year,
)

from marquee.functions.dates import week_start
from marquee.functions.media import is_movie_or_show, media_type_or_unknown
from marquee.functions.scoring import BREAKOUT_POPULARITY
from marquee.metrics.movement import with_daily_change
from marquee.operators.calendar import build_timeline
from marquee.operators.ranking import rank_within, top_per_group
from marquee.schemas import SNAPSHOT_KEY
from marquee.scratch import materialize
from marquee.trends.lifecycles import CATALOG_MIN_AGE_YEARS, build_title_window

# Round weekly totals before ranking so that floating-point summation order cannot break ties.
TOTAL_DECIMALS = 6

# Titles up to this many years old are new releases.
NEW_RELEASE_MAX_AGE_YEARS = 1


def compute_turnover(snapshots: DataFrame) -> DataFrame:
    """Count each snapshot's debuts, holdovers and comebacks, and the exits since the previous snapshot."""
    # Pre-aggregate to one row per (snapshot_date, last_seen) pair; all metrics derive from these counts.
    transitions_df = materialize(
        snapshots.select(
            "snapshot_date",
            lag("snapshot_date").over(build_title_window()).alias("last_seen"),
        )
        .groupBy("snapshot_date", "last_seen")
        .count(),
        "chart-moves",
    )
    title_count = col("count")
    last_seen = col("last_seen")
    dates_df = build_timeline(transitions_df).select(
        "snapshot_date", col("previous").alias("previous_date")
    )
    previous_counts_df = transitions_df.groupBy(
        col("snapshot_date").alias("previous_date")
    ).agg(F.sum(title_count).alias("before"))
    exits = coalesce(col("before") - col("holdovers"), lit(0))
    return (
        transitions_df.join(broadcast(dates_df), "snapshot_date")
        .join(broadcast(previous_counts_df), "previous_date", "left")
        .groupBy("snapshot_date", "previous_date", "before")
        .agg(
            F.sum(title_count).alias("title_count"),
            F.sum(when(last_seen.isNull(), title_count).otherwise(0)).alias("debuts"),
            F.sum(
                when(last_seen == col("previous_date"), title_count).otherwise(0)
            ).alias("holdovers"),
            F.sum(
                when(last_seen < col("previous_date"), title_count).otherwise(0)
            ).alias("comebacks"),
        )
        .withColumns({"exits": exits, "exit_rate": exits / col("before")})
        .drop("before")
    )


def build_weekly_chart(snapshots: DataFrame, count: int = 50) -> DataFrame:
    """Return each week's top movies and top shows by total popularity, with their exact previous-week rank.

    Only the top titles need a previous rank, which avoids a full sort of each week. Their previous-week totals
    (at most `count` per chart) are broadcast, and each task counts the titles that ranked ahead of them.
    """
    chart_keys = ["week_start", "media_type"]
    totals_df = materialize(
        snapshots.filter(is_movie_or_show() & col("popularity").isNotNull())
        .groupBy(
            "tmdb_id",
            week_start(col("snapshot_date")).alias("week_start"),
            "media_type",
        )
        .agg(
            max_by("title", "snapshot_date").alias("title"),
            F.sum("popularity").alias("total_popularity"),
            F.count("*").alias("days_trending"),
            F.round(F.sum("popularity"), TOTAL_DECIMALS).alias("points"),
        ),
        "weekly-totals",
    )
    top_titles_df = materialize(
        top_per_group(totals_df, chart_keys, [desc("points"), "tmdb_id"], count),
        "leaders",
    )

    previous_keys_df = top_titles_df.select(
        date_sub("week_start", 7).alias("week_start"), "media_type", "tmdb_id"
    )
    previous_totals_df = totals_df.join(
        broadcast(previous_keys_df), [*chart_keys, "tmdb_id"]
    ).select(
        *chart_keys, col("tmdb_id").alias("leader_id"), col("points").alias("mark")
    )
    score = col("points")
    leader_score = col("mark")
    previous_ranks_df = (
        totals_df.join(broadcast(previous_totals_df), chart_keys)
        .filter(
            (score > leader_score)
            | ((score == leader_score) & (col("tmdb_id") <= col("leader_id")))
        )
        .groupBy(
            date_add("week_start", 7).alias("week_start"), "media_type", "leader_id"
        )
        .agg(F.count("*").alias("previous_rank"))
        .withColumnRenamed("leader_id", "tmdb_id")
    )
    return top_titles_df.join(
        broadcast(previous_ranks_df), [*chart_keys, "tmdb_id"], "left"
    ).select(
        *chart_keys,
        "rank",
        "tmdb_id",
        "title",
        "total_popularity",
        "days_trending",
        "previous_rank",
    )


def compute_cohort_retention(snapshots: DataFrame) -> DataFrame:
    """Compute the share of each weekly debut cohort trending in each later week, through the last week of data."""
    week = week_start(col("snapshot_date"))
    cohort_keys = ["cohort_week", "media_type"]
    cohort_activity_df = (
        snapshots.select(
            week.alias("week"),
            lag(week).over(build_title_window()).alias("week_before"),
            first(week).over(build_title_window()).alias("cohort_week"),
            first("media_type").over(build_title_window()).alias("media_type"),
        )
        .filter(~col("week").eqNullSafe(col("week_before")))
        .groupBy("cohort_week", media_type_or_unknown(), "week")
        .count()
        .groupBy(*cohort_keys)
        .agg(map_from_entries(collect_list(struct("week", "count"))).alias("by_week"))
        .withColumn("last_week", snapshots.agg(F.max(week)).scalar())
    )
    cohort_size = try_element_at("by_week", "cohort_week")
    active_titles = coalesce(try_element_at("by_week", "week"), lit(0))
    weeks = explode(sequence("cohort_week", "last_week", expr("INTERVAL 7 DAYS")))
    return cohort_activity_df.withColumn("week", weeks).select(
        *cohort_keys,
        (datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since"),
        cohort_size.alias("cohort_size"),
        active_titles.alias("active_titles"),
        (active_titles / cohort_size).alias("retention"),
    )


def find_top_decile_gains(snapshots: DataFrame) -> DataFrame:
    """Return popular titles in each day's top decile by gain. Unlike velocity scores, ranks are robust to outliers."""
    daily_change_df = with_daily_change(snapshots.filter(col("popularity").isNotNull()))
    comparable_df = daily_change_df.filter(col("previous_popularity").isNotNull())
    changes_df = materialize(
        comparable_df.select(*SNAPSHOT_KEY, "popularity", "popularity_change"),
        "changes",
    )
    return (
        rank_within(changes_df, ["snapshot_date"], "popularity_change")
        .filter(10 * (col("rank") - 1) < col("group_size"))
        .filter(
            (col("popularity_change") > 0) & (col("popularity") > BREAKOUT_POPULARITY)
        )
        .withColumnsRenamed({"rank": "gain_rank", "group_size": "compared_titles"})
    )


def roll_up_by_title_age(snapshots: DataFrame) -> DataFrame:
    """Aggregate weekly engagement by media type and title age. Subtotal rows are labeled `all`."""
    age_years = year("snapshot_date").cast("bigint") - col("release_year")
    age_class = (
        when(age_years.isNull(), "unknown")
        .when(age_years <= NEW_RELEASE_MAX_AGE_YEARS, "new")
        .when(age_years < CATALOG_MIN_AGE_YEARS, "recent")
        .otherwise("catalog")
    )
    # Pre-aggregate to weekly grain, since the grouping sets expand each row four times.
    title_weeks_df = (
        snapshots.filter(is_movie_or_show())
        .withColumns(
            {"week_start": week_start(col("snapshot_date")), "age_class": age_class}
        )
        .groupBy("tmdb_id", "week_start", "media_type", "age_class")
        .agg(
            F.count("*").alias("days"),
            F.sum("popularity").alias("total"),
            F.count("popularity").alias("readings"),
        )
    )
    breakdowns = ([], ["media_type"], ["age_class"], ["media_type", "age_class"])
    grouping_sets = [["week_start", *breakdown] for breakdown in breakdowns]
    rollup_df = title_weeks_df.groupingSets(
        grouping_sets, "week_start", "media_type", "age_class"
    ).agg(
        F.sum("days").alias("title_days"),
        count_distinct("tmdb_id").alias("title_count"),
        try_divide(F.sum("total"), F.sum("readings")).alias("avg_popularity"),
        F.sum("total").alias("total"),
    )
    is_week_total = col("media_type").isNull() & col("age_class").isNull()
    week_total = F.max(when(is_week_total, col("total"))).over(
        Window.partitionBy("week_start")
    )
    shares_df = rollup_df.withColumn(
        "popularity_share", try_divide("total", week_total)
    )
    return shares_df.drop("total").fillna("all", ["media_type", "age_class"])
