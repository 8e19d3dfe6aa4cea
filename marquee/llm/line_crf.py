"""A linear-chain conditional random field (CRF) that labels the lines of a text as good or bad.

The score of a label sequence is the sum of the emission scores of its good lines, plus a transition bonus for each
adjacent pair with the same label. A line's emission score is a sum of weights over its own features and those of
the previous and next lines. Sequences are concatenated into one array, and `lengths` gives the length of each.
"""

from collections import Counter
from typing import NamedTuple

import numpy as np

from marquee.llm.adam import Weights, minimize, sigmoid

NUM_FEATURES = 15
NUM_LEVELS = 16
LINES_PER_CHAIN = 32
CHAINS_PER_STEP = 128
TRAINING_STEPS = 500
REGULARIZATION_STRENGTH = 1e-4

_LOWER, _UPPER, _DIGIT, _SPACE, _STOP, _PAUSE, _SYMBOL = _KINDS = range(7)
_RATIO_BIN_EDGES = [
    1e-9,
    0.01,
    0.02,
    0.04,
    0.07,
    0.1,
    0.14,
    0.18,
    0.25,
    0.35,
    0.5,
    0.65,
    0.75,
    0.85,
    0.95,
]


def _classify_byte(byte: int) -> int:
    """Return a byte's character class. Non-ASCII bytes count as lowercase so non-Latin scripts aren't penalized."""
    character = chr(byte)
    class_matches = (
        byte > 127 or character.islower(),
        character.isupper(),
        character.isdigit(),
        character.isspace(),
        character in ".?",
        character in ",;:'\"()-",
    )
    return class_matches.index(True) if any(class_matches) else _SYMBOL


_BYTE_CLASSES = np.array([_classify_byte(byte) for byte in range(256)], np.uint8)


class LineFeatures(NamedTuple):
    """Binned features (`levels`) and byte `sizes` of each non-blank line, with line counts per text (`lengths`)."""

    levels: np.ndarray
    sizes: np.ndarray
    lengths: np.ndarray


def extract_features(texts: list[bytes]) -> LineFeatures:
    """Extract per-line features: character class ratios, first and last byte class, word statistics and repetition."""
    lines, line_stats, lengths = [], [], []
    for text in texts:
        text_lines = [line for line in map(bytes.strip, text.split(b"\n")) if line]
        occurrences = Counter(text_lines)
        for previous, line in zip([None, *text_lines], text_lines):
            words = line.split()
            line_stats.append(
                (
                    len(line),
                    len(words),
                    len(set(words)),
                    occurrences[line],
                    line == previous,
                )
            )
        lines += text_lines
        lengths.append(len(text_lines))
    sizes, words, distinct_words, occurrences, repeats_previous = (
        np.array(line_stats, np.int64).reshape(-1, 5).T
    )
    byte_classes = _BYTE_CLASSES[np.frombuffer(b"".join(lines), np.uint8)]
    starts = np.cumsum(sizes) - sizes
    class_ratios = [
        np.add.reduceat(byte_classes == kind, starts, dtype=np.int32) / sizes
        for kind in _KINDS
    ]
    features = [
        *(
            np.digitize(ratio, _RATIO_BIN_EDGES)
            for ratio in (*class_ratios, distinct_words / words)
        ),
        byte_classes[starts],
        byte_classes[starts + sizes - 1],
        np.log2(words) * 1.5,
        np.log2(distinct_words) * 1.5,
        sizes // words,
        np.ceil(np.log2(occurrences)),
        repeats_previous,
    ]
    levels = np.minimum(np.stack(features, axis=1), NUM_LEVELS - 1).astype(np.uint8)
    return LineFeatures(levels, sizes, np.array(lengths, np.int64))


def _get_context_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row indices of the current, previous and next line for each line, clamped to its sequence."""
    ends = np.repeat(np.cumsum(lengths), lengths)
    rows = np.arange(len(ends))
    return np.stack(
        [
            rows,
            np.maximum(rows - 1, ends - np.repeat(lengths, lengths)),
            np.minimum(rows + 1, ends - 1),
        ]
    )


def _get_feature_indices(levels: np.ndarray) -> np.ndarray:
    return levels + np.arange(NUM_FEATURES) * NUM_LEVELS


def compute_emission_scores(
    weights: Weights, levels: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return each line's contribution to the sequence score when it is labelled good."""
    indices = _get_feature_indices(levels)
    return sum(
        table[indices].sum(axis=1)[rows]
        for table, rows in zip(weights["features"], _get_context_indices(lengths))
    )


def forward_backward(
    scores: np.ndarray, bonus: float, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the log-odds that each line is good given the prefix ending at it, and the suffix starting at it."""
    forward, backward = scores.copy(), scores.copy()
    last = np.cumsum(lengths) - 1
    first = last + 1 - lengths

    def compute_message(log_odds: np.ndarray) -> np.ndarray:
        return np.logaddexp(log_odds + bonus, 0) - np.logaddexp(log_odds, bonus)

    for step in range(1, lengths.max(initial=0)):
        active = last - first >= step
        first, last = first[active], last[active]
        forward[first + step] += compute_message(forward[first + step - 1])
        backward[last - step] += compute_message(backward[last - step + 1])
    return forward, backward


def compute_marginals(
    weights: Weights, levels: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the marginal probability that each line is good."""
    scores = compute_emission_scores(weights, levels, lengths)
    forward, backward = forward_backward(scores, weights["bonus"][0], lengths)
    return sigmoid(forward + backward - scores)


def compute_gradient(
    weights: Weights, levels: np.ndarray, labels: np.ndarray, lengths: np.ndarray
) -> Weights:
    """Return the gradient of the mean per-line negative log-likelihood: expected minus observed feature counts."""
    scores = compute_emission_scores(weights, levels, lengths)
    bonus = weights["bonus"][0]
    forward, backward = forward_backward(scores, bonus, lengths)
    errors = np.repeat(sigmoid(forward + backward - scores) - labels, NUM_FEATURES)
    indices = _get_feature_indices(levels)
    context = _get_context_indices(lengths)
    feature_grads = [
        np.bincount(indices[rows].ravel(), errors, NUM_FEATURES * NUM_LEVELS)
        for rows in context
    ]
    left = np.flatnonzero(context[2] != context[0])
    left_odds = forward[left]
    right_odds = backward[left + 1]
    same_label_prob = sigmoid(
        bonus
        + np.logaddexp(left_odds + right_odds, 0)
        - np.logaddexp(left_odds, right_odds)
    )
    bonus_grad = (same_label_prob - (labels[left] == labels[left + 1])).sum(
        keepdims=True
    )
    return {
        "features": np.stack(feature_grads) / len(labels),
        "bonus": bonus_grad / len(labels),
    }


def fit(levels: np.ndarray, labels: np.ndarray) -> Weights:
    """Fit the CRF weights on the concatenated lines of all documents. With no lines, every marginal is 0.5.

    Training sequences start at random offsets and cross document boundaries. This exposes the model to
    transitions between good and bad lines, even though the labels are assigned per document.
    """
    initial_weights = {
        "features": np.zeros((3, NUM_FEATURES * NUM_LEVELS)),
        "bonus": np.zeros(1),
    }
    rng = np.random.default_rng(0)
    lengths = np.full(CHAINS_PER_STEP, LINES_PER_CHAIN)

    def compute_minibatch_gradient(weights: Weights) -> Weights:
        rows = (
            rng.integers(len(labels), size=(CHAINS_PER_STEP, 1))
            + np.arange(LINES_PER_CHAIN)
        ).ravel() % len(labels)
        grads = compute_gradient(weights, levels[rows], labels[rows], lengths)
        return {
            name: grad + REGULARIZATION_STRENGTH * weights[name]
            for name, grad in grads.items()
        }

    return (
        minimize(initial_weights, compute_minibatch_gradient, TRAINING_STEPS, 0.05)
        if len(labels)
        else initial_weights
    )
