"""Helpers to evaluate expensive parsing expressions only once per row."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline_outer, struct


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add new columns like `withColumns`, but block predicate pushdown so later filters do not recompute them.

    Spark pushes a filter below a projection by inlining the projected expression everywhere the filter
    references it. It does not push a filter on a generator's output below the generator.
    """
    parsed = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", inline_outer(array(parsed)))
