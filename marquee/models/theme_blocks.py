"""Executor-side functions for theme clustering, each applied to one block's `titles` and vocabulary (`words`).

An encoded title stores its words as `places`, which are indices into the block's sorted vocabulary. A theme's
centroid is its column of the words' `sums`, divided by its norm in `lengths`.
"""

import sys
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NO_THEME = -1


class _TermWeights(NamedTuple):
    """A sparse title-term matrix in COO format: title row indices, vocabulary indices and weights."""

    rows: np.ndarray
    places: np.ndarray
    weights: np.ndarray


def _compute_term_weights(titles: pa.Table, words: pa.Table) -> _TermWeights:
    index_lists = titles["places"].combine_chunks()
    rows = pc.list_parent_indices(index_lists).to_numpy()
    word_indices = index_lists.flatten().to_numpy().astype(np.intp)
    idf = words["rarity"].to_numpy()[word_indices]
    return _TermWeights(
        rows, word_indices, idf / np.sqrt(np.bincount(rows, idf**2))[rows]
    )


def _compute_centroids(words: pa.Table, lengths: Sequence[float]) -> np.ndarray:
    sums = (
        words["sums"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(words), len(lengths))
    )
    return sums / [length or 1.0 for length in lengths]


def _assign_themes(terms: _TermWeights, centroids: np.ndarray) -> np.ndarray:
    """Return each title's most similar theme among those it shares a word with, breaking ties by smallest id."""
    cosines = np.stack(
        [
            np.bincount(terms.rows, terms.weights * centroid.take(terms.places))
            for centroid in centroids.T
        ]
    )
    has_overlap = cosines > 0
    return np.where(
        has_overlap.any(axis=0),
        np.where(has_overlap, cosines.round(12), -1).argmax(axis=0),
        NO_THEME,
    )


def _sum_theme_weights(
    terms: _TermWeights, words: pa.Table, themes: np.ndarray, centroids: np.ndarray
) -> pa.Table:
    """Return `words` with per-theme weight `sums` and their share of the similarity to `centroids` (`closeness`)."""
    term_themes = themes[terms.rows]
    is_assigned = term_themes != NO_THEME
    sums = np.zeros(centroids.shape)
    np.add.at(
        sums,
        (terms.places[is_assigned], term_themes[is_assigned]),
        terms.weights[is_assigned],
    )
    sum_lists = pa.ListArray.from_arrays(
        np.arange(0, sums.size + 1, sums.shape[1], dtype=np.int32), sums.ravel()
    )
    passthrough_cols = {name: words[name] for name in ("block", "word", "rarity")}
    return pa.table(
        {
            **passthrough_cols,
            "sums": sum_lists,
            "closeness": (sums * centroids).sum(axis=1),
        }
    )


def encode(titles: pa.Table, words: pa.Table) -> pa.Table:
    """Encode titles containing any of `words` as vocabulary indices (`places`) and a hash of those words (`content`)."""
    if not len(words):
        return pa.table({})
    words = words.sort_by("word")
    word_lists = titles["words"].combine_chunks()
    word_index = pc.index_in(word_lists.flatten(), words["word"].combine_chunks())
    terms = (
        titles.select(["block", "tmdb_id"])
        .take(pc.list_parent_indices(word_lists))
        .append_column("place", word_index)
    )
    by_title = terms.filter(word_index.is_valid()).group_by(
        ["block", "tmdb_id"], use_threads=False
    )
    encoded = by_title.aggregate([("place", "list")])
    index_lists = encoded["place_list"].combine_chunks()
    hashes = words["hash"].take(index_lists.flatten()).to_numpy()
    content_hash = np.bitwise_xor.reduceat(hashes, index_lists.offsets.to_numpy()[:-1])
    return pa.table(
        {
            "block": encoded["block"],
            "tmdb_id": encoded["tmdb_id"],
            "places": index_lists,
            "content": content_hash,
        }
    )


def sum_seeds(
    seeds: Mapping[int, int], theme_count: int, titles: pa.Table, words: pa.Table
) -> pa.Table:
    """Sum word weights per theme over the titles that `seeds` maps to a theme."""
    if not len(titles):
        return pa.table({})
    words = words.sort_by("word")
    themes = np.array(
        [seeds.get(tmdb_id, NO_THEME) for tmdb_id in titles["tmdb_id"].to_pylist()]
    )
    return _sum_theme_weights(
        _compute_term_weights(titles, words),
        words,
        themes,
        np.zeros((len(words), theme_count)),
    )


def sum_nearest(
    lengths: Sequence[float], titles: pa.Table, words: pa.Table
) -> pa.Table:
    """Assign each title to its nearest theme and sum word weights per theme."""
    words = words.sort_by("word")
    terms = _compute_term_weights(titles, words)
    centroids = _compute_centroids(words, lengths)
    return _sum_theme_weights(terms, words, _assign_themes(terms, centroids), centroids)


def assign(lengths: Sequence[float], titles: pa.Table, words: pa.Table) -> pa.Table:
    """Return the nearest `theme_id` for each title that shares a word with a theme."""
    words = words.sort_by("word")
    themes = _assign_themes(
        _compute_term_weights(titles, words), _compute_centroids(words, lengths)
    )
    return pa.table(
        {"tmdb_id": titles["tmdb_id"], "theme_id": themes.astype(np.int32)}
    ).filter(themes != NO_THEME)
