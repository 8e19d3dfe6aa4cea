"""Exact k-nearest-neighbour search for low-dimensional points, without an all-pairs comparison.

Space is partitioned into cells with roughly equal point counts, which Spark searches in parallel. Searching a
point's own cell gives provisional neighbours and a search radius; the point is then replicated only to the other
cells within that radius. This is the partition-based join of Lu et al., "Efficient Processing of k Nearest
Neighbor Joins using MapReduce" (2012), with k-d tree leaves as cells.
"""

import math
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    get,
    lit,
    posexplode,
    sort_array,
    sqrt,
    struct,
    transform,
)

from marquee.operators import box_search
from marquee.operators.joins import lookup_join
from marquee.operators.ranking import top_per_group
from marquee.scratch import materialize, materialize_with_metrics
from marquee.session import shuffle_partitions

# Larger cells replicate fewer points across boundaries, so use only as many as parallelism and memory require.
MIN_CELL_POINTS = 1_000
TARGET_CELL_POINTS = 200_000

# These limit the sample used to compute cell boundaries. They affect only performance, never the result.
MAX_CELLS = 16_384
SAMPLE_PER_CELL = box_search.LEAF_SIZE * 3 // 4

# Cells are hash-partitioned, so extra partitions make it less likely that two cells share a task.
TASKS_PER_CELL = 4

_QUERY_SCHEMA = "id bigint, vector array<double>, reach double"
_RESULT_SCHEMA = f"{_QUERY_SCHEMA}, cell bigint, found array<struct<squared:double,neighbour:bigint>>"


def _nearest_to_each_vector(points: DataFrame, count: int) -> DataFrame:
    """Return each distinct `vector` with its `count` `nearest` points, including those at distance zero."""
    # Only the first `count` ids of a vector can be neighbours, so drop the rest to keep duplicates from skewing a cell.
    top_per_vector = top_per_group(points, ["vector"], ["id"], count).select(
        "id", "vector"
    )
    capped_points, metrics = materialize_with_metrics(
        top_per_vector, "sites", size=F.count("*")
    )
    point_count = metrics["size"]
    default_partitions = shuffle_partitions(points.sparkSession)
    cell_count = min(
        max(
            1,
            min(point_count // MIN_CELL_POINTS, default_partitions),
            point_count // TARGET_CELL_POINTS,
        ),
        MAX_CELLS,
    )
    sample = capped_points.sample(
        min(1.0, SAMPLE_PER_CELL * cell_count / max(point_count, 1)), seed=0
    )
    cells = box_search.build_kd_tree(box_search.to_vector_matrix(sample.toArrow()))
    assign_cells = partial(box_search.send_to_cells, cells)
    search = partial(box_search.search_cell, count=count)
    num_partitions = TASKS_PER_CELL * cell_count

    local_results = materialize(
        capped_points.withColumn("reach", lit(box_search.HOME_LEAF_ONLY))
        .mapInArrow(assign_cells, f"{_QUERY_SCHEMA}, cell bigint")
        .withColumn("reach", lit(math.inf))
        .repartition(num_partitions, "cell")
        .groupBy("cell")
        .applyInArrow(
            lambda cell_points: search(cell_points, cell_points), _RESULT_SCHEMA
        ),
        "home-neighbours",
    )
    sq_radius = coalesce(get("found", count - 1)["squared"], lit(math.inf))
    cross_cell_queries = (
        local_results.select(
            "id", "vector", sq_radius.alias("reach"), col("cell").alias("home")
        )
        .mapInArrow(assign_cells, f"{_QUERY_SCHEMA}, home bigint, cell bigint")
        .filter(col("cell") != col("home"))
        .drop("home")
    )
    points_by_cell = local_results.select("cell", "id", "vector")
    cross_cell_results = (
        points_by_cell.repartition(num_partitions, "cell")
        .groupBy("cell")
        .cogroup(cross_cell_queries.repartition(num_partitions, "cell").groupBy("cell"))
        .applyInArrow(
            lambda cell_points, queries: search(cell_points, queries), _RESULT_SCHEMA
        )
    )
    candidates = local_results.unionByName(cross_cell_results).select(
        "vector", explode("found").alias("candidate")
    )
    nearest = F.slice(sort_array(collect_set("candidate")), 1, count)
    return candidates.groupBy("vector").agg(nearest.alias("nearest"))


def nearest_neighbours(points: DataFrame, count: int) -> DataFrame:
    """For each `id`, return the `count` nearest other points by `vector`, as `rank`, `neighbour` and `distance`.

    Distances are Euclidean, and ties are broken by smallest id.
    """
    neighbours = transform(
        F.filter("nearest", lambda entry: entry.neighbour != col("id")),
        lambda entry: struct(
            sqrt(entry.squared).alias("distance"), entry.neighbour.alias("neighbour")
        ),
    )
    return (
        lookup_join(points, _nearest_to_each_vector(points, count + 1), ["vector"])
        .select(
            "id",
            posexplode(F.slice(sort_array(neighbours), 1, count)).alias(
                "index", "other"
            ),
        )
        .select(
            "id", (col("index") + 1).alias("rank"), "other.neighbour", "other.distance"
        )
    )
