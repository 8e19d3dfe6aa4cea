"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of edges never grows,
and the number of iterations is logarithmic in the longest chain. A node's smallest neighbour is computed by
an aggregation and joined back, so the neighbours of a high-degree node are never collected in one task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    greatest,
    least,
    lit,
    when,
)

from marquee.operators.joins import lookup_join
from marquee.scratch import materialize_with_metrics


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace the `low` endpoint of each edge with that node's smallest neighbour, if it has a smaller one."""
    low_min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    return lookup_join(edges, low_min_neighbours, ["low"]).select(
        "high",
        coalesce("smallest", "low").alias("low"),
        col("smallest").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node's smaller neighbours to the smallest of them."""
    is_rewired = col("low") != col("smallest")
    return lookup_join(edges, _min_neighbours(edges), ["high"]).select(
        when(is_rewired, col("low")).otherwise(col("high")).alias("high"),
        col("smallest").alias("low"),
        (col("moved") | is_rewired).alias("moved"),
    )


def connected_components(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each connected `node` to its `root`, the smallest node in its component; roots themselves are omitted.

    `df` is an edge list with endpoints in `src_col` and `dst_col`, which may be of any orderable type.
    """
    edges = df.filter(col(src_col) != col(dst_col)).select(
        greatest(src_col, dst_col).alias("high"),
        least(src_col, dst_col).alias("low"),
        lit(True).alias("moved"),
    )
    while True:
        distinct_edges = edges.groupBy("high", "low").agg(
            bool_or("moved").alias("moved")
        )
        edges, metrics = materialize_with_metrics(
            distinct_edges, "components", moved=count_if("moved")
        )
        if not metrics["moved"]:
            return edges.select(col("high").alias("node"), col("low").alias("root"))
        edges = _small_star(_large_star(edges))
