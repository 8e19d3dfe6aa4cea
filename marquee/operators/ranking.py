"""Ranking, top-N and median operators for groups that are too large for a single task."""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, pmod, rank, row_number, when

from marquee.operators.joins import lookup_join
from marquee.scratch import materialize
from marquee.session import shuffle_partitions

BUCKETS_PER_PARTITION = 4
MAX_BUCKETS = 10_000


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    count: int,
) -> DataFrame:
    """Return the top `count` rows of each group, sorted by `order_by`, with a 1-based `rank` column.

    Spark applies the limit within each task before the shuffle, provided `count` does not exceed
    `spark.sql.optimizer.windowGroupLimitThreshold` (1,000 by default).
    """
    ranked_df = df.withColumn(
        "rank", row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    )
    return ranked_df.filter(col("rank") <= count)


def _with_range_buckets(df: DataFrame, value_col: str) -> DataFrame:
    """Add a range bucket (`_band`) that increases with `value_col`, and a salt (`_slice`) to limit skew.

    Bucket boundaries are approximate quantiles. A frequent value always falls on a boundary and gets its own
    bucket. Its rows all tie, so they need not share a partition and can be salted.
    """
    num_buckets = min(
        BUCKETS_PER_PARTITION * shuffle_partitions(df.sparkSession), MAX_BUCKETS
    )
    # Adding zero normalizes -0.0 to 0.0, which Bucketizer would otherwise treat as different values.
    cast_df = df.withColumn("_value", col(value_col).cast("double") + 0.0)
    quantiles = cast_df.approxQuantile(
        "_value", [i / num_buckets for i in range(1, num_buckets)], 0.25 / num_buckets
    )
    splits = sorted({0.0, *filter(math.isfinite, quantiles)})
    bucketizer = Bucketizer(
        splits=[-math.inf, *splits, math.inf], inputCol="_value", outputCol="_bucket"
    )
    is_boundary = expr(f"_value IN ({', '.join(f'{split!r}D' for split in splits)})")
    return bucketizer.transform(cast_df).select(
        *df.columns,
        (col("_bucket").cast("int") * 2 - is_boundary.cast("int")).alias("_band"),
        when(is_boundary, pmod(F.hash(*df.columns), lit(num_buckets)))
        .otherwise(0)
        .alias("_slice"),
    )


def rank_within(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Add each row's exact `rank` within its group, by `value_col` descending, and the `group_size`.

    The rank is 1 plus the number of rows with a strictly greater value. Rows are ranked within range buckets
    and then offset by the row count of the higher buckets, so no task sorts a whole group. Rows with a null
    value or group key are dropped. `df` is scanned three times; materialize it if it is expensive to compute.
    """
    bucketed_df = _with_range_buckets(df.filter(col(value_col).isNotNull()), value_col)
    group_window = Window.partitionBy(*group_cols)
    offsets_df = (
        bucketed_df.groupBy(*group_cols, "_band")
        .count()
        .withColumn(
            "_above",
            F.sum("count").over(group_window.orderBy(desc("_band"))) - col("count"),
        )
        .withColumn("group_size", F.sum("count").over(group_window))
        .drop("count")
    )
    rank_in_bucket = rank().over(
        Window.partitionBy("_band", "_slice", *group_cols).orderBy(desc(value_col))
    )
    ranked_df = bucketed_df.withColumn("_in_band", rank_in_bucket)
    joined_df = lookup_join(
        ranked_df,
        materialize(offsets_df, "rank-offsets"),
        [*group_cols, "_band"],
        "inner",
    )
    return joined_df.select(
        *df.columns, (col("_above") + col("_in_band")).alias("rank"), "group_size"
    )


def running_total(
    df: DataFrame, group_cols: Sequence[str], value_col: str, count: str
) -> DataFrame:
    """Add the `running_total` of the `count` column per group, ordered by `value_col`, and the `group_total`.

    `df` must have one row per group and value. As in `rank_within`, it is range-bucketed and scanned three times.
    """
    bucketed = _with_range_buckets(df, value_col)
    group_window = Window.partitionBy(*group_cols)
    offsets_df = (
        bucketed.groupBy(*group_cols, "_band")
        .agg(F.sum(count).alias("_sum"))
        .withColumn(
            "_below", F.sum("_sum").over(group_window.orderBy("_band")) - col("_sum")
        )
        .withColumn("group_total", F.sum("_sum").over(group_window))
    )
    sums_df = bucketed.withColumn(
        "_in_band",
        F.sum(count).over(Window.partitionBy("_band", *group_cols).orderBy(value_col)),
    )
    joined_df = lookup_join(
        sums_df,
        materialize(offsets_df, "total-offsets"),
        [*group_cols, "_band"],
        "inner",
    )
    return joined_df.select(
        *df.columns,
        (col("_below") + col("_in_band")).alias("running_total"),
        "group_total",
    )


def median_of_ranked(value_col: str) -> Column:
    """Return an aggregate expression for the exact median of a group ranked by `rank_within`."""

    def value_at(position: Column) -> Column:
        return F.min(when(col("rank") <= position, col(value_col)))

    return (
        value_at(expr("(group_size + 1) div 2"))
        + value_at(expr("group_size div 2 + 1"))
    ) / 2
