"""Deterministic, bounded-size training samples that are independent of partitioning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import xxhash64


def is_sample_candidate(row_hash: Column, sample_size: int, total_rows: int) -> Column:
    """Return whether a 64-bit hash is within a cutoff that admits slightly more than `sample_size` of `total_rows`."""
    expected_count = sample_size + 6 * sample_size**0.5 + 40
    return row_hash / 2.0**64 + 0.5 <= expected_count / max(total_rows, 1)


def sample_by_hash(
    df: DataFrame, key_columns: list[str], sample_size: int, total_rows: int
) -> DataFrame:
    """Return up to `sample_size` rows with the lowest hashes of `key_columns`. `total_rows` is the row count of `df`.

    A plain top-k would send `sample_size` rows from every partition to one node, so high hashes are filtered out first.
    """
    row_hash = xxhash64(*key_columns)
    return (
        df.filter(is_sample_candidate(row_hash, sample_size, total_rows))
        .orderBy(row_hash, *key_columns)
        .limit(sample_size)
    )
