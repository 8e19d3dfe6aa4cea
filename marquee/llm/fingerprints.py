"""Document fingerprints using consistent weighted sampling (Ioffe, "Improved Consistent Sampling", 2010).

A text is treated as a bag of words weighted by term frequency. Each sample selects one word and a quantised
level of its weight, using random numbers derived from the word rather than the text. Two texts produce the same
sample with probability equal to their generalised Jaccard similarity: sum(min weights) / sum(max weights).
"""

from collections import Counter
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, length, lit, sequence, size, substring

from marquee.llm.texts import apply_text_udf, plain_words, mix64, hash_words

NUM_SAMPLES = 128
# Samples are stored as 16-bit hashes, so two different samples collide with probability 1/65,536.
BYTES_PER_SAMPLE = 2


def _bits_to_uniform(bits: np.ndarray, num_bits: int) -> np.ndarray:
    """Map random `num_bits`-bit integers to uniform floats in the open interval (0, 1)."""
    return (bits.astype(np.float32) + 0.5) * np.float32(2.0**-num_bits)


def _compute_sample_keys(
    term_hashes: np.ndarray, log_weights: np.ndarray, seed: np.uint64
) -> np.ndarray:
    """Compute each weighted term's sort key for one sample: cost in the high bits, sample hash in the low 16."""
    seeded_hashes = mix64(term_hashes ^ seed)
    bits16 = seeded_hashes.view(np.uint16).reshape(-1, 4).T
    bits32 = mix64(seeded_hashes).view(np.uint32).reshape(-1, 2).T
    # The negative log of the product of two uniform variates is Gamma(2, 1) distributed.
    stride = -np.log(_bits_to_uniform(bits16[0], 16) * _bits_to_uniform(bits16[1], 16))
    scale = -np.log(
        _bits_to_uniform(bits32[0] >> 9, 23) * _bits_to_uniform(bits32[1] >> 9, 23)
    )
    offset = _bits_to_uniform(bits16[2], 16)
    level = np.floor(log_weights / stride + offset)
    cost = scale * np.exp(stride * (offset - level - 1))
    sample_hash = bits16[3] + level.astype(np.int32).astype(np.uint16)
    return cost.view(np.uint32).astype(np.uint64) << 16 | sample_hash


def _fingerprints(samples: int, texts: list[bytes]) -> list[bytes]:
    bags = [Counter(plain_words(text)) for text in texts]
    sizes = np.array([len(bag) for bag in bags])
    starts = (np.cumsum(sizes) - sizes)[sizes > 0]
    term_hashes = hash_words(chain.from_iterable(bags))
    counts = np.fromiter(chain.from_iterable(bag.values() for bag in bags), np.uint64)
    # Most (term, count) pairs recur across texts, so deduplicate them to compute each key only once.
    _, unique_indices, inverse = np.unique(
        term_hashes + mix64(counts), return_index=True, return_inverse=True
    )
    term_hashes = term_hashes[unique_indices]
    log_weights = np.log(counts[unique_indices]).astype(np.float32)
    signatures = np.zeros((len(texts), samples), ">u2")
    for sample, seed in enumerate(mix64(np.arange(1, samples + 1, dtype=np.uint64))):
        min_keys = np.minimum.reduceat(
            _compute_sample_keys(term_hashes, log_weights, seed).take(inverse), starts
        )
        signatures[sizes > 0, sample] = min_keys & 0xFFFF
    return [row.tobytes() for row in signatures]


def fingerprint(text: Column | str, samples: int = NUM_SAMPLES) -> Column:
    """Compute the fingerprint of a full text, at two bytes per sample. It depends only on the text's words.

    Words are runs of letters and digits, with ASCII letters lowercased. Null texts and texts with no words
    get an all-zero fingerprint.
    """
    return apply_text_udf(text, partial(_fingerprints, samples), pa.binary())


def estimate_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching samples in two fingerprints, or null if either is null.

    This estimates their generalised Jaccard similarity with a standard error of at most 0.5 / sqrt(samples).
    """
    starts = sequence(lit(1), length(left), lit(BYTES_PER_SAMPLE))

    def sample_matches(start: Column) -> Column:
        return (
            substring(left, start, BYTES_PER_SAMPLE)
            == substring(right, start, BYTES_PER_SAMPLE)
        ).cast("int")

    return aggregate(
        starts, lit(0), lambda acc, start: acc + sample_matches(start)
    ) / size(starts)
