"""Lineage columns added to every raw row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

# Value of the `source` column for each raw table.
TRENDING_SOURCE = "tmdb_trending"
DETAILS_SOURCE = "tmdb_details"
BASICS_SOURCE = "imdb_basics"
RATINGS_SOURCE = "imdb_ratings"


def add_lineage_columns(df: DataFrame, ingested_at: Column, source: str) -> DataFrame:
    """Add ingestion time, date and source columns. The time comes from the data, so reloads are deterministic."""
    return df.withColumns(
        {
            "ingested_at": ingested_at,
            "source": lit(source),
            "ingest_date": ingested_at.cast("date"),
        }
    )
