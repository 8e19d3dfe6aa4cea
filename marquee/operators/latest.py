"""Deduplication to the latest row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc_nulls_last, row_number


def latest_per_key(
    df: DataFrame, key: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row for each `key`, ordering by `order_cols` descending with nulls last.

    Spark applies the one-row limit within each task before the shuffle, so even a heavily skewed key
    shuffles only one row per task. List the most selective key column first, as it leads the sort.
    """
    window = Window.partitionBy(*key).orderBy(
        *(desc_nulls_last(name) for name in order_cols)
    )
    return (
        df.withColumn("_age", row_number().over(window))
        .filter(col("_age") == 1)
        .drop("_age")
    )
