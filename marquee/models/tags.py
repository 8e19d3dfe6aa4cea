"""Models on the bipartite graph of titles and their tags (genres and networks)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    count,
    explode,
    greatest,
    lit,
    size,
    split,
    transform,
    when,
)

from marquee.functions.ordering import order_by_popularity
from marquee.functions.text import distinct_names
from marquee.metrics.scorecards import filter_tv_shows
from marquee.operators.joins import lookup_join
from marquee.operators.tag_system import solve_tag_system
from marquee.scratch import materialize_with_metrics
from marquee.snapshot.titles import get_latest_titles

TAG_COLUMNS = {"genre": "genres", "network": "networks"}


def _tags() -> Column:
    """Return a title's tags as `type:name`, so that genre and network names cannot collide."""

    def build_prefixed_tags(tag_type: str) -> Column:
        names = distinct_names(coalesce(TAG_COLUMNS[tag_type], lit("")))
        return transform(names, lambda name: concat(lit(f"{tag_type}:"), name))

    return concat(*map(build_prefixed_tags, TAG_COLUMNS)).alias("tags")


def estimate_rating_effects(snapshots: DataFrame, penalty: float = 5.0) -> DataFrame:
    """Compute the rating of each genre and network over rated shows, both raw and adjusted for their other tags.

    A show's rating is modelled as the overall mean plus one effect per tag, fitted by ridge regression.
    """
    rating = col("imdb_rating")
    rated_shows = (
        filter_tv_shows(get_latest_titles(snapshots))
        .filter(rating.isNotNull())
        .select(_tags(), rating)
    )
    titles, metrics = materialize_with_metrics(
        rated_shows, "rated-shows", mean=avg(rating)
    )
    global_mean = lit(metrics["mean"]).cast("double")
    tag_stats = (
        titles.withColumn("tag", explode("tags"))
        .groupBy("tag")
        .agg(count("*").alias("title_count"), avg(rating).alias("raw_rating"))
    )
    residual_sum = col("title_count") * (col("raw_rating") - global_mean)
    effects = solve_tag_system(
        titles.withColumn("weight", lit(1.0)),
        tag_stats.select(
            "tag", lit(float(penalty)).alias("diagonal"), residual_sum.alias("target")
        ),
    )
    type_and_name = split("tag", ":", 2)
    return tag_stats.join(effects, "tag").select(
        type_and_name[0].alias("tag_type"),
        type_and_name[1].alias("tag"),
        "title_count",
        "raw_rating",
        (global_mean + col("value")).alias("adjusted_rating"),
    )


def personalized_pagerank(
    snapshots: DataFrame, num_seeds: int = 5, restart_prob: float = 0.15
) -> DataFrame:
    """Compute personalised PageRank for tagged titles, seeded with the most popular ones on the latest date.

    The random walk moves from a title to one of its tags, then to one of that tag's titles. A tag passes the
    same flow to each of its titles, so the system has one unknown per tag, and a title's score is the sum
    over its tags. Title-to-title edges are never built.
    """
    degree, damping = size("tags"), 1 - restart_prob
    latest_titles = get_latest_titles(snapshots).select(
        "tmdb_id", "snapshot_date", "popularity", _tags()
    )
    titles, metrics = materialize_with_metrics(
        latest_titles, "tagged-titles", today=F.max("snapshot_date")
    )
    tagged = titles.filter(degree > 0)
    seeds = (
        tagged.filter(col("snapshot_date") == metrics["today"])
        .orderBy(*order_by_popularity())
        .take(num_seeds)
    )
    if not seeds:
        return tagged.limit(0).select("tmdb_id", lit(0.0).alias("score"))

    teleport = when(
        col("tmdb_id").isin([row.tmdb_id for row in seeds]), restart_prob / len(seeds)
    ).otherwise(0.0)
    title_tags = tagged.withColumn("tag", explode("tags"))
    flows = solve_tag_system(
        tagged.withColumn("weight", -damping / degree),
        title_tags.groupBy("tag").agg(
            count("*").cast("double").alias("diagonal"),
            F.sum(teleport / degree).alias("target"),
        ),
    )
    return (
        lookup_join(title_tags, flows, ["tag"])
        .groupBy("tmdb_id")
        .agg((teleport + damping * F.sum(greatest("value", lit(0.0)))).alias("score"))
    )
