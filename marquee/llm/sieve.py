"""Selective joins that prefilter a large table with a bitmap to avoid shuffling unmatched rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from marquee.operators.joins import lookup_join
from marquee.scratch import materialize

# Maximum number of 64-bit words (one per row) in the bitmap, regardless of the number of keys.
BITMAP_WORDS = 1 << 20


def _get_bitmap_position(key: Column) -> tuple[Column, Column]:
    key_hash = xxhash64(key)
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), pmod(key_hash, lit(64)).cast("int")
    )
    return pmod(shiftright(key_hash, 6), lit(BITMAP_WORDS)), bit_mask


def prefilter_by_bitmap(rows: DataFrame, lookup: DataFrame, on: str) -> DataFrame:
    """Return the `rows` whose join key is in `lookup`, plus some false positives.

    The lookup keys are hashed into a fixed-size bitmap, which is broadcast to filter `rows` without a shuffle.
    The false positive rate grows with the number of keys.
    """
    word_index, bit_mask = _get_bitmap_position(col(on))
    bitmap = lookup.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    is_bit_set = (col("_word") == word_index) & (col("_bits").bitwiseAND(bit_mask) != 0)
    return rows.join(broadcast(bitmap), is_bit_set, "left_semi")


def prefiltered_join(rows: DataFrame, lookup: DataFrame, on: str) -> DataFrame:
    """Inner-join the prefiltered `rows` with `lookup`, which is read twice and so should be materialized."""
    return lookup_join(prefilter_by_bitmap(rows, lookup, on), lookup, [on], "inner")


def filter_to_duplicate_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return the rows whose `key` occurs more than once. `rows` is computed twice rather than materialized."""
    duplicate_keys = rows.groupBy(key).count().filter("count > 1").select(key)
    return prefiltered_join(rows, materialize(duplicate_keys, "shared-keys"), key)
