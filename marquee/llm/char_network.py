"""A character-level convolutional network that separates real secrets from false positives.

The input is a fixed-width window with three regions: the left context, a slice of the candidate, and the right
context. Characters are embedded and convolved, each region is pooled, and a dense layer produces a logit. A
candidate too long for one window is split across several and scored with their maximum logit.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from marquee.llm.adam import Weights, minimize, sigmoid

BEFORE, VALUE, AFTER = 24, 40, 12
EMBEDDING, KERNEL, FILTERS, HIDDEN = 12, 5, 32, 32
BATCH_SIZE = 64
TRAINING_STEPS = 900

# Id 0 is padding, and the last id represents all non-ASCII characters.
_VOCAB_SIZE = 129
_WINDOW_WIDTH = BEFORE + VALUE + AFTER
_POOLING_REGIONS = (
    slice(0, BEFORE),
    slice(BEFORE, BEFORE + VALUE),
    slice(BEFORE + VALUE, _WINDOW_WIDTH),
)


class Candidate(NamedTuple):
    before: str
    value: str
    after: str


class _Activations(NamedTuple):
    patches: np.ndarray
    responses: np.ndarray
    pooled: np.ndarray
    hidden: np.ndarray
    logits: np.ndarray


def encode_windows(candidates: Sequence[Candidate]) -> tuple[np.ndarray, np.ndarray]:
    """Encode `candidates` as windows of character ids, and return them with each window's candidate index."""
    windows, candidate_indices = [], []
    for index, (before, value, after) in enumerate(candidates):
        left = before[-BEFORE:].rjust(BEFORE, "\0")
        right = after[:AFTER].ljust(AFTER, "\0")
        last_start = max(len(value) - VALUE, 0)
        for start in (*range(0, last_start, VALUE), last_start):
            windows.append(
                left + value[start : start + VALUE].ljust(VALUE, "\0") + right
            )
            candidate_indices.append(index)
    codes = np.frombuffer("".join(windows).encode("utf-32-le"), "<u4")
    return np.minimum(codes, _VOCAB_SIZE - 1).astype(np.uint8).reshape(
        -1, _WINDOW_WIDTH
    ), np.array(candidate_indices, np.intp)


def init_weights(rng: np.random.Generator) -> Weights:
    """Initialise random weights, with similar embeddings within each character class (lower, upper, digit)."""

    def he_normal(fan_in: int, fan_out: int) -> np.ndarray:
        return rng.normal(0, (2 / fan_in) ** 0.5, (fan_in, fan_out))

    char_classes = np.array(
        [
            [char.islower(), char.isupper(), char.isdigit()]
            for char in map(chr, range(_VOCAB_SIZE))
        ]
    )
    embedding = (
        rng.normal(0, 1, (_VOCAB_SIZE, EMBEDDING))
        * np.where(char_classes.any(axis=1), 0.1, 0.4)[:, None]
    )
    embedding[:, :3] += char_classes
    weights = {
        "embedding": embedding,
        "filters": he_normal(EMBEDDING * KERNEL, FILTERS),
        "filter_bias": np.zeros(FILTERS),
        "dense": he_normal((len(_POOLING_REGIONS) + 1) * FILTERS, HIDDEN),
        "dense_bias": np.zeros(HIDDEN),
        "output": he_normal(HIDDEN, 1)[:, 0],
        "output_bias": np.zeros(1),
    }
    return {name: value.astype(np.float32) for name, value in weights.items()}


def forward(weights: Weights, char_ids: np.ndarray) -> _Activations:
    """Run the forward pass on a batch of windows. Each region is max-pooled, and the value is also mean-pooled."""
    embedded = weights["embedding"][
        np.pad(char_ids, ((0, 0), (KERNEL // 2, KERNEL // 2)))
    ]
    patches = sliding_window_view(embedded, (KERNEL, EMBEDDING), (1, 2)).reshape(
        -1, KERNEL * EMBEDDING
    )
    responses = np.maximum(
        patches @ weights["filters"] + weights["filter_bias"], 0
    ).reshape(-1, _WINDOW_WIDTH, FILTERS)
    max_pooled = [responses[:, region].max(axis=1) for region in _POOLING_REGIONS]
    pooled = np.concatenate(
        [*max_pooled, responses[:, _POOLING_REGIONS[1]].mean(axis=1)], axis=1
    )
    hidden = np.maximum(pooled @ weights["dense"] + weights["dense_bias"], 0)
    return _Activations(
        patches,
        responses,
        pooled,
        hidden,
        hidden @ weights["output"] + weights["output_bias"],
    )


def compute_gradient(
    weights: Weights, char_ids: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute the gradient of the mean cross-entropy loss over a batch of windows by backpropagation."""
    activations = forward(weights, char_ids)
    d_logits = (sigmoid(activations.logits) - labels) / len(labels)
    d_hidden = np.outer(d_logits, weights["output"]) * (activations.hidden > 0)
    *d_max_pooled, d_mean = np.split(
        (d_hidden @ weights["dense"].T)[:, None], len(_POOLING_REGIONS) + 1, axis=2
    )
    d_responses = np.zeros_like(activations.responses)
    for region, d_max in zip(_POOLING_REGIONS, d_max_pooled):
        np.put_along_axis(
            d_responses[:, region],
            activations.responses[:, region].argmax(1, keepdims=True),
            d_max,
            1,
        )
    d_responses[:, _POOLING_REGIONS[1]] += d_mean / VALUE
    d_responses = (d_responses * (activations.responses > 0)).reshape(-1, FILTERS)

    d_patches = (d_responses @ weights["filters"].T).reshape(
        -1, _WINDOW_WIDTH, KERNEL, EMBEDDING
    )
    padded = np.pad(char_ids, ((0, 0), (KERNEL // 2, KERNEL // 2)))
    d_embedded = np.zeros((*padded.shape, EMBEDDING), d_patches.dtype)
    for offset in range(KERNEL):
        d_embedded[:, offset : offset + _WINDOW_WIDTH] += d_patches[:, :, offset]
    d_table = [
        np.bincount(padded.ravel(), channel, _VOCAB_SIZE)
        for channel in d_embedded.reshape(-1, EMBEDDING).T
    ]
    return {
        "embedding": np.stack(d_table, axis=1),
        "filters": activations.patches.T @ d_responses,
        "filter_bias": d_responses.sum(axis=0),
        "dense": activations.pooled.T @ d_hidden,
        "dense_bias": d_hidden.sum(axis=0),
        "output": d_logits @ activations.hidden,
        "output_bias": d_logits.sum(keepdims=True),
    }


def fit(candidates: Sequence[Candidate], is_secret: Sequence[bool]) -> Weights:
    """Train the network on labelled candidates. Training is deterministic for a given input."""
    rng = np.random.default_rng(0)
    char_ids, candidate_indices = encode_windows(candidates)
    labels = np.array(is_secret, np.float32)[candidate_indices]

    def compute_minibatch_gradient(weights: Weights) -> Weights:
        batch = rng.integers(len(labels), size=BATCH_SIZE)
        return compute_gradient(weights, char_ids[batch], labels[batch])

    return minimize(
        init_weights(rng),
        compute_minibatch_gradient,
        TRAINING_STEPS if len(labels) else 0,
        0.01,
    )


def logits(weights: Weights, candidates: Sequence[Candidate]) -> np.ndarray:
    """Return the uncalibrated log-odds that each candidate is a secret."""
    char_ids, candidate_indices = encode_windows(candidates)
    max_logits = np.full(len(candidates), -np.inf)
    for start in range(0, len(char_ids), BATCH_SIZE):
        batch = slice(start, start + BATCH_SIZE)
        np.maximum.at(
            max_logits,
            candidate_indices[batch],
            forward(weights, char_ids[batch]).logits,
        )
    return max_logits
