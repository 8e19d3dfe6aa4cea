"""Column expressions for a title's media type."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit

MOVIE = "movie"
TV = "tv"
UNKNOWN = "unknown"


def is_movie_or_show() -> Column:
    """Check that `media_type` is a movie or TV show rather than a person or an unknown type."""
    return col("media_type").isin(MOVIE, TV)


def media_type_or_unknown() -> Column:
    """Return `media_type` with nulls replaced by `unknown`, so it can be used as a key."""
    return coalesce("media_type", lit(UNKNOWN)).alias("media_type")
