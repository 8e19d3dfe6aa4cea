"""Skew-tolerant equi-joins that spread hot keys over many tasks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from marquee.session import shuffle_partitions

# Approximate number of rows per key that each side contributes to one `tiled_join` tile.
TILE_ROWS = 1_000


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `lookup_df` to `df` on the columns `on`, tolerating skewed keys in `df`.

    `how` is `left`, `inner`, `left_semi` or `left_anti`; null keys never match.

    Spark broadcasts `lookup_df` if it is small, and otherwise AQE splits skewed partitions at run
    time. That requires the join to have its own shuffle on both sides, but a `lookup_df` that was just
    grouped or deduplicated by `on` would reuse its existing partitioning. Null-safe equality is
    partitioned differently from plain equality, which forces those shuffles.
    """
    non_null_df = lookup_df.filter(" AND ".join(f"{name} IS NOT NULL" for name in on))
    key_aliases = {name: f"_lookup_{name}" for name in on}
    join_condition = [
        col(name).eqNullSafe(col(alias)) for name, alias in key_aliases.items()
    ]
    return df.join(
        non_null_df.withColumnsRenamed(key_aliases), join_condition, how
    ).drop(*key_aliases.values())


def tiled_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Inner-join two DataFrames that may both be skewed on the same key.

    Spark splits partitions by input size, so it misses a key whose few megabytes produce billions of
    pairs. Here each side of a key is salted into buckets according to its row count, and each pair of buckets
    is joined as a separate tile. Both sides are read twice, and neither is broadcast, whatever its estimated size.
    """

    def count_buckets(df: DataFrame, count_col: str) -> DataFrame:
        return df.groupBy(*on).agg(ceil(count("*") / tile_rows).alias(count_col))

    def assign_salt(df: DataFrame, count_col: str) -> Column:
        return pmod(xxhash64(*df.columns), coalesce(count_col, lit(1)))

    def explode_salts(count_col: str) -> Column:
        return explode(sequence(lit(0), coalesce(count_col, lit(1)) - 1))

    bucket_counts = (
        count_buckets(left, "_rows")
        .hint("merge")
        .join(count_buckets(right, "_columns"), list(on))
        .filter("_rows * _columns > 1")
    )
    salted_left = lookup_join(left, bucket_counts, on).select(
        *left.columns,
        assign_salt(left, "_rows").alias("_row"),
        explode_salts("_columns").alias("_column"),
    )
    salted_right = lookup_join(right, bucket_counts, on).select(
        *right.columns,
        explode_salts("_rows").alias("_row"),
        assign_salt(right, "_columns").alias("_column"),
    )
    # An explicit partition count stops AQE from coalescing the tiles because their input is small.
    tile_key = [*on, "_row", "_column"]
    num_partitions = shuffle_partitions(left.sparkSession)
    joined = (
        salted_left.repartition(num_partitions, *tile_key)
        .hint("merge")
        .join(salted_right.repartition(num_partitions, *tile_key), tile_key)
    )
    return joined.drop("_row", "_column")
