"""Shared helpers for document keys, tokenization, and passing text to NumPy in size-bounded chunks."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, struct, xxhash64
from pyspark.sql.pandas.types import from_arrow_type

CHUNK_BYTES = 4 << 20

_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()


def document_key(id_column: str, text_column: str) -> Column:
    """Build a non-null composite key that sorts by ID and is equal only for rows with the same ID and text."""
    return struct(col(id_column).alias("id"), xxhash64(text_column).alias("text_hash"))


def pack_row(docs: DataFrame, **extra_columns: Column) -> DataFrame:
    """Nest all columns of `docs` in a `row` struct so their names cannot collide with the added `extra_columns`."""
    return docs.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in extra_columns.items()),
    )


def unpack_row(rows: DataFrame, **results: Column) -> DataFrame:
    """Flatten the `row` struct into columns, adding `results` and replacing any columns with the same name."""
    row = col("row")
    for name, column in results.items():
        row = row.withField(f"`{name}`", column)
    return rows.select(row.alias("row")).select("row.*")


def to_utf8(text: Column | str) -> Column:
    """Cast `text` to UTF-8 bytes, treating null as empty."""
    return coalesce(text, lit("")).cast("binary")


def split_on_whitespace(text: bytes) -> list[bytes]:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return text.lower().split()


def plain_words(text: bytes) -> list[bytes]:
    """Tokenize `text` into runs of ASCII alphanumerics and non-ASCII characters, lowercasing ASCII letters."""
    return text.translate(_NORMALIZATION_TABLE).split()


def hash_words(words: Iterable[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which every output bit depends on all input bits."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def iter_chunks(
    values: pa.Array, sizes: pa.Array, chunk_size: int
) -> Iterator[pa.Array]:
    """Yield consecutive slices of `values` whose total `sizes` exceed `chunk_size` by at most one value."""
    lengths = sizes.to_numpy().astype(np.int64)
    chunk_ids = (np.cumsum(lengths) - lengths) // chunk_size
    for start, end in pairwise(
        [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1), len(values)]
    ):
        yield values[start:end]


def apply_text_udf(
    text: Column | str,
    func: Callable[[list[bytes]], Any],
    return_type: pa.DataType,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply `func` to `text` as an Arrow UDF, passing whole texts in chunks of about `chunk_bytes`.

    `func` takes a list of UTF-8 encoded texts and returns one value per text, as a list or an Arrow array.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in iter_chunks(batch, pc.binary_length(batch), chunk_bytes):
                yield pa.array(func(chunk.to_pylist()), return_type)

    return arrow_udf(process_batches, from_arrow_type(return_type))(to_utf8(text))
