"""Similarity search and clustering for launches: the first week of titles that charted for seven straight days."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    datediff,
    lit,
    log,
    transform,
    when,
)

from marquee.operators.neighbours import nearest_neighbours
from marquee.scratch import materialize

LAUNCH_DAYS = 7
SEED = 7


def extract_launch_weeks(snapshots: DataFrame) -> DataFrame:
    """Return one row per launch with its seven daily popularity values in `week`, materialized for reuse.

    Titles present on the earliest snapshot date are excluded because they may have been trending before it.
    """
    debut_date = F.min("snapshot_date").over(Window.partitionBy("tmdb_id"))
    day_offset = datediff("snapshot_date", "debut")
    week = array(
        *(
            F.max(when(day_offset == day, col("popularity")))
            for day in range(LAUNCH_DAYS)
        )
    )
    launches = (
        snapshots.withColumn("debut", debut_date)
        .filter(col("debut") > snapshots.agg(F.min("snapshot_date")).scalar())
        .filter((day_offset < LAUNCH_DAYS) & (col("popularity") > 0))
        .groupBy("tmdb_id")
        .agg(week.alias("week"), F.count("*").alias("days"))
        .filter(col("days") == LAUNCH_DAYS)
    )
    return materialize(launches.drop("days"), "launches")


def find_comparable_launches(snapshots: DataFrame, count: int = 5) -> DataFrame:
    """Find the `count` nearest neighbours of each launch by log-popularity curve."""
    log_curve = transform("week", lambda popularity: log(popularity))
    points = extract_launch_weeks(snapshots).select(
        col("tmdb_id").alias("id"), log_curve.alias("vector")
    )
    return nearest_neighbours(points, count).withColumnsRenamed(
        {"id": "tmdb_id", "neighbour": "similar_id"}
    )


def cluster_launch_shapes(snapshots: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Cluster launches with k-means on their first-week popularity curves, normalized to sum to one."""
    days = range(LAUNCH_DAYS)
    week, shape = col("week"), col("shape")
    total = sum(week[day] for day in days)
    shapes = extract_launch_weeks(snapshots).withColumn(
        "shape", array(*(week[day] / total for day in days))
    )
    if shapes.isEmpty():
        clustered = shapes.withColumn("cluster_id", lit(0))
    else:
        vectors = shapes.withColumn("features", array_to_vector("shape"))
        # The default solver for dense vectors fails when there are fewer rows than clusters.
        kmeans = KMeans(
            k=num_clusters,
            maxIter=50,
            seed=SEED,
            solver="row",
            predictionCol="cluster_id",
        )
        clustered = kmeans.fit(vectors).transform(vectors)
    centroids = clustered.groupBy("cluster_id").agg(
        array(*(avg(shape[day]) for day in days)).alias("mean")
    )
    squared_distance = sum((shape[day] - col("mean")[day]) ** 2 for day in days).alias(
        "squared_distance"
    )
    return clustered.join(broadcast(centroids), "cluster_id").select(
        "tmdb_id", "cluster_id", squared_distance
    )
