"""Sort orders for leaderboards. Each ends with a tie-breaker key, so results do not depend on partitioning."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, desc, desc_nulls_last

# Round mean ratings before comparing them, so floating-point summation order cannot affect ties.
RATING_DECIMALS = 9


def order_by_popularity() -> list[Column]:
    """Return the sort order for titles by descending popularity, nulls last."""
    return [desc_nulls_last("popularity"), asc("tmdb_id")]


def order_by_velocity() -> list[Column]:
    """Return the sort order for titles by descending velocity score."""
    return [desc("velocity_score"), asc("tmdb_id")]


def order_by_rating(rating_col: str, name_col: str) -> list[Column]:
    """Return the sort order by descending `rating_col`, nulls last, with ties broken by `name_col`."""
    return [F.round(rating_col, RATING_DECIMALS).desc_nulls_last(), asc(name_col)]
