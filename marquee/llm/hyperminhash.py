"""HyperMinHash sketches of word shingles (Yu and Weber, "HyperMinHash: MinHash in LogLog space", 2017).

Each shingle is hashed into one of 256 buckets. A bucket's 16-bit register stores only the leading-zero count of
its minimum hash and the ten bits after the leading one. The register of an empty bucket is 0.
"""

from math import log
from typing import NamedTuple

import numpy as np

from marquee.llm.texts import mix64, split_on_whitespace, hash_words

BUCKET_BITS = 8
NUM_BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10
# For a pair exactly at the threshold: the maximum probability that LSH banding misses it, and the number of
# standard errors its estimate may fall below the threshold. More similar pairs are far less likely to be missed.
MAX_FALSE_NEGATIVE_RATE = 1e-5
ERROR_MARGIN = 5.0

_VALUE_BITS = 52


class Banding(NamedTuple):
    bands: int
    rows: int


def choose_banding(threshold: float) -> Banding:
    """Choose the most rows per band that keep the miss rate at `threshold` within `MAX_FALSE_NEGATIVE_RATE`."""
    for rows in range(16, 0, -1):
        if (1 - threshold**rows) ** (NUM_BUCKETS // rows) <= MAX_FALSE_NEGATIVE_RATE:
            return Banding(NUM_BUCKETS // rows, rows)
    raise ValueError(
        f"{NUM_BUCKETS} registers cannot find pairs of similarity {threshold}"
    )


def shingle_set(text: bytes, width: int) -> np.ndarray:
    """Return the sorted, distinct hashes of a text's `width`-word shingles.

    A text with fewer than `width` words yields a single shingle, or none if it has no words.
    """
    word_hashes = hash_words(split_on_whitespace(text))
    if not len(word_hashes):
        return word_hashes
    num_shingles = max(len(word_hashes) - width + 1, 1)
    shingles = word_hashes[:num_shingles]
    for offset in range(1, min(width, len(word_hashes))):
        shingles = mix64(shingles) + word_hashes[offset : offset + num_shingles]
    shingles = np.sort(mix64(shingles))
    return shingles[np.append(True, shingles[1:] != shingles[:-1])]


def sketch(shingles: np.ndarray) -> np.ndarray:
    """Compute the HyperMinHash registers for a sorted set of shingle hashes."""
    buckets = (shingles >> (64 - BUCKET_BITS)).astype(np.intp)
    min_indices = np.flatnonzero(np.diff(buckets, prepend=-1))
    values = (shingles[min_indices] << BUCKET_BITS) >> (64 - _VALUE_BITS) | 1
    fraction, exponent = np.frexp(values.astype(np.float64))
    leading_zeros = _VALUE_BITS - exponent
    mantissa = ((2 * fraction - 1) * (1 << MANTISSA_BITS)).astype(np.int32)
    registers = np.zeros(NUM_BUCKETS, np.uint16)
    registers[buckets[min_indices]] = (leading_zeros + 1) << MANTISSA_BITS | mantissa
    return registers


# Probe order for each bucket: a fixed pseudorandom permutation of all buckets.
_DENSIFICATION_ORDER = (
    mix64(np.arange(1, NUM_BUCKETS**2 + 1, dtype=np.uint64))
    .reshape(NUM_BUCKETS, -1)
    .argsort()
    .astype(np.uint8)
)


def compute_band_keys(registers: np.ndarray, banding: Banding) -> np.ndarray:
    """Compute a 64-bit LSH key for each band of each row of `registers`.

    An empty bucket copies the register of the first non-empty bucket in its probe order, so registers match as
    often for short texts as for long ones of equal similarity (Shrivastava, "Optimal Densification", 2017).
    """
    dense = registers.copy()
    row, bucket = np.nonzero((registers == 0) & registers.any(axis=1, keepdims=True))
    for probes in _DENSIFICATION_ORDER.T:
        dense[row, bucket] = fill_values = registers[row, probes[bucket]]
        row = row[fill_values == 0]
        bucket = bucket[fill_values == 0]
    keys = mix64(np.arange(1, banding.bands + 1, dtype=np.uint64))
    for offset in range(banding.rows):
        keys = mix64(
            keys + dense[:, offset : banding.bands * banding.rows : banding.rows]
        )
    return keys.view(np.int64)


def estimate_random_collisions(size: int, other_sizes: np.ndarray) -> np.ndarray:
    """Estimate the number of registers that match by chance between disjoint sets of the given sizes.

    With a and b hashes per bucket, both minima lie near x with density a b exp(-(a + b) x), and a register there
    covers an average width of x / (2 ln 2) / 2^MANTISSA_BITS. The estimate is the integral of their product.
    """
    load = size / NUM_BUCKETS
    other_load = other_sizes / NUM_BUCKETS
    total_load = load + other_load
    per_bucket = (
        load * other_load / total_load**2 * (1 - np.exp(-total_load) * (1 + total_load))
    )
    return NUM_BUCKETS * per_bucket / (2 * log(2)) / (1 << MANTISSA_BITS)


def estimate_jaccard(
    registers: np.ndarray,
    size: int,
    other_registers: np.ndarray,
    other_sizes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate the collision-corrected Jaccard similarity between one sketch and each row of `other_registers`.

    Returns the estimates and the number of occupied buckets that each is based on.
    """
    num_matching = ((other_registers == registers) & (registers != 0)).sum(axis=1)
    num_occupied = np.count_nonzero(other_registers | registers, axis=1)
    return (
        num_matching - estimate_random_collisions(size, other_sizes)
    ) / num_occupied, num_occupied


def may_reach_threshold(
    threshold: float, estimate: np.ndarray, num_occupied: np.ndarray
) -> np.ndarray:
    """Return whether the true similarity could reach `threshold`, given each estimate's margin of error."""
    return estimate + 1 / num_occupied >= threshold - ERROR_MARGIN * np.sqrt(
        threshold * (1 - threshold) / num_occupied
    )
