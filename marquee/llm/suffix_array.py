"""Suffix array construction for one shard of training text, with vectorized search for test suffixes."""

from typing import NamedTuple

import numpy as np

# Sentinel that terminates each test item. Training symbols are never negative, so no match can cross it.
ITEM_END = -1


class Matches(NamedTuple):
    """Maximal exact matches between the test and training text."""

    test_start: np.ndarray
    start: np.ndarray
    length: np.ndarray


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes in lexicographic order.

    Uses prefix doubling: each pass doubles the compared prefix length and sorts only the suffixes that are still
    tied (Larsson and Sadakane, "Faster Suffix Sorting", 2007).
    """
    num_symbols = len(symbols)
    rank = np.append(symbols.astype(np.int64) + 1, 0)
    base = max(num_symbols, rank.max()) + 1
    suffix_array = np.arange(num_symbols)
    tied = np.arange(num_symbols)
    prefix_length = 1
    while len(tied):
        starts = suffix_array[tied]
        keys = (
            rank[starts] * base + rank[np.minimum(starts + prefix_length, num_symbols)]
        )
        sort_order = keys.argsort()
        starts = starts[sort_order]
        keys = keys[sort_order]
        is_group_start = np.append(True, keys[1:] != keys[:-1])
        suffix_array[tied] = starts
        rank[starts] = np.maximum.accumulate(np.where(is_group_start, tied, 0)) + 1
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        prefix_length *= 2
    return suffix_array


def _lower_bound(
    symbols: np.ndarray,
    suffix_array: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    targets: np.ndarray,
) -> np.ndarray:
    """Binary-search each range of `suffix_array` for the first index whose symbol is at least that range's target."""
    low, high = low.copy(), high.copy()
    active = np.flatnonzero(low < high)
    while len(active):
        middle = (low[active] + high[active]) // 2
        is_below = symbols[suffix_array[middle]] < targets[active]
        low[active[is_below]] = middle[is_below] + 1
        high[active[~is_below]] = middle[~is_below]
        active = active[low[active] < high[active]]
    return low


def _spread(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand the ranges [`low`, `high`) into parallel arrays of range indices and values."""
    sizes = high - low
    range_ids = np.repeat(np.arange(len(low)), sizes)
    return range_ids, np.arange(len(range_ids)) + (high - np.cumsum(sizes))[range_ids]


def find_maximal_matches(
    symbols: np.ndarray, test: np.ndarray, min_lengths: np.ndarray
) -> Matches:
    """Return all maximal matches, where a match starting at `test[i]` must be at least `min_lengths[i]` long.

    `symbols` must end with a sentinel that does not occur in `test`. Each test suffix tracks the range of training
    suffixes that share its prefix and narrows it by binary search, one symbol at a time. When a training suffix
    leaves the range, its match cannot be extended further.
    """
    suffix_array = build_suffix_array(symbols)
    suffixes = np.flatnonzero(test != ITEM_END)
    low = np.zeros_like(suffixes)
    high = np.full_like(suffixes, len(symbols))
    matches, depth = [np.empty((3, 0), np.int64)], 0
    while len(suffixes):
        targets = test[suffixes + depth]
        next_low = _lower_bound(symbols[depth:], suffix_array, low, high, targets)
        next_high = _lower_bound(
            symbols[depth:], suffix_array, next_low, high, targets + 1
        )
        meets_min_length = depth >= min_lengths[suffixes]
        # A suffix has no maximal match if all its occurrences are contained in those of the preceding suffix.
        is_subsumed = np.append(
            False,
            (np.diff(suffixes) == 1)
            & ((next_high - next_low)[:-1] == (high - low)[1:]),
        )
        emit = meets_min_length & ~is_subsumed & (next_high - next_low < high - low)
        if emit.any():
            range_ids, indices = _spread(
                np.append(low[emit], next_high[emit]),
                np.append(next_low[emit], high[emit]),
            )
            candidates = np.stack(
                [
                    np.tile(suffixes[emit], 2)[range_ids],
                    suffix_array[indices],
                    np.full_like(indices, depth),
                ]
            )
            matches.append(
                candidates[:, test[candidates[0] - 1] != symbols[candidates[1] - 1]]
            )
        active = (next_low < next_high) & ~(meets_min_length & is_subsumed)
        suffixes = suffixes[active]
        low = next_low[active]
        high = next_high[active]
        depth += 1
    return Matches(*np.concatenate(matches, axis=1))
