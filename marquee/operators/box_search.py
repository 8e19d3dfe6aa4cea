"""Executor-side functions for the nearest-neighbour search: building and querying k-d trees.

Search radii, including the `reach` column, are always squared distances.
"""

import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LEAF_SIZE = 128
QUERY_CHUNK_SIZE = 50_000

# Sentinel radius below any distance, which restricts a point to the leaf that contains it.
HOME_LEAF_ONLY = -1.0


class SplitNode(NamedTuple):
    """An internal k-d tree node, split along one axis. A leaf child is an array of its points' row indices."""

    axis: int
    at: float
    lower: "Boxes"
    upper: "Boxes"


Boxes = SplitNode | np.ndarray


def to_vector_matrix(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Convert the `vector` column to a matrix."""
    return (
        pc.list_flatten(table["vector"])
        .to_numpy()
        .reshape(len(table), -1 if len(table) else 0)
    )


def build_kd_tree(vectors: np.ndarray, indices: np.ndarray | None = None) -> Boxes:
    """Split points at the median of their widest axis until no leaf has more than `LEAF_SIZE` distinct points."""
    indices = np.arange(len(vectors)) if indices is None else indices
    if (
        len(indices) <= LEAF_SIZE
        or not (widths := np.ptp(vectors[indices], axis=0)).any()
    ):
        return indices
    axis = int(widths.argmax())
    coords = vectors[indices, axis]
    split_value = min(np.median(coords), coords[coords < coords.max()].max())
    lower = indices[coords <= split_value]
    upper = indices[coords > split_value]
    return SplitNode(
        axis, split_value, build_kd_tree(vectors, lower), build_kd_tree(vectors, upper)
    )


def _iter_candidate_leaves(
    tree: Boxes, vectors: np.ndarray, sq_radii: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each leaf with the indices of the `vectors` that lie inside it or within their search radius of it."""
    # `axis_dists` holds each vector's per-axis squared distance to the node's region.
    stack = [(tree, np.arange(len(vectors)), np.zeros(vectors.shape[::-1]))]
    while stack:
        node, indices, axis_dists = stack.pop()
        if isinstance(node, np.ndarray):
            yield node, indices
            continue
        offset = vectors[indices, node.axis] - node.at
        for child, inside in ((node.lower, offset <= 0), (node.upper, offset > 0)):
            child_dists = axis_dists.copy()
            child_dists[node.axis] = np.where(inside, axis_dists[node.axis], offset**2)
            in_range = np.flatnonzero(inside | (sum(child_dists) <= sq_radii[indices]))
            if len(in_range):
                stack.append(
                    (child, indices[in_range], child_dists.take(in_range, axis=1))
                )


def send_to_cells(
    cells: Boxes, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replicate each row to its own `cell` and to every other cell within its search radius (`reach`)."""
    for batch in batches:
        leaves, indices = zip(
            *_iter_candidate_leaves(
                cells, to_vector_matrix(batch), batch["reach"].to_numpy()
            )
        )
        cell_ids = np.repeat(
            [leaf.max(initial=0) for leaf in leaves], list(map(len, indices))
        )
        yield batch.take(np.concatenate(indices)).append_column(
            "cell", pa.array(cell_ids)
        )


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    total, buffer = np.zeros((2, len(left), len(right)))
    for left_coords, right_coords in zip(left.T, np.ascontiguousarray(right.T)):
        total += np.square(
            np.subtract(left_coords[:, None], right_coords, out=buffer), out=buffer
        )
    return total


def _find_nearest(
    tree: Boxes, points: pa.Table, queries: pa.RecordBatch, count: int
) -> pa.ListArray:
    """Return each query's `count` nearest points within its search radius, as (squared distance, id)."""
    vectors = to_vector_matrix(points)
    ids = points["id"].to_numpy()
    query_vectors = to_vector_matrix(queries)
    sq_radii = queries["reach"].to_numpy().copy()

    def scan_leaf(
        leaf: np.ndarray, indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Shrink the radius of queries with more than `count` matches in this leaf, then return the pairs in range."""
        sq_dists = _squared_distances(query_vectors[indices], vectors[leaf])
        exceeds_count = (
            np.count_nonzero(sq_dists <= sq_radii[indices, None], axis=1) > count
        )
        if exceeds_count.any():
            sq_radii[indices[exceeds_count]] = np.partition(
                sq_dists[exceeds_count], count - 1, axis=1
            )[:, count - 1]
        query_idx, point_idx = np.divmod(
            np.flatnonzero(sq_dists <= sq_radii[indices, None]), len(leaf)
        )
        return indices[query_idx], sq_dists[query_idx, point_idx], ids[leaf[point_idx]]

    # Scan each query's own leaf first to tighten its radius, which prunes most other leaves.
    for leaf, indices in _iter_candidate_leaves(
        tree, query_vectors, np.full(len(query_vectors), HOME_LEAF_ONLY)
    ):
        scan_leaf(leaf, indices)
    pairs = [
        scan_leaf(leaf, indices)
        for leaf, indices in _iter_candidate_leaves(tree, query_vectors, sq_radii)
    ]

    query_idx, sq_dists, neighbour_ids = map(np.concatenate, zip(*pairs))
    order = np.lexsort((neighbour_ids, sq_dists, query_idx))
    rank_in_query = np.arange(len(order)) - np.searchsorted(
        query_idx[order], query_idx[order]
    )
    top_k = order[rank_in_query < count]
    entries = pa.StructArray.from_arrays(
        [sq_dists[top_k], neighbour_ids[top_k]], ["squared", "neighbour"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(query_idx[top_k], np.arange(len(query_vectors) + 1)), entries
    )


def search_cell(points: pa.Table, queries: pa.Table, count: int) -> pa.Table:
    """Append a `found` column listing each query's `count` nearest `points` within its search radius (`reach`)."""
    tree = build_kd_tree(to_vector_matrix(points))
    chunks = queries.combine_chunks().to_batches(QUERY_CHUNK_SIZE)
    neighbours = [
        _find_nearest(tree, points, chunk, count) for chunk in chunks if len(chunk)
    ]
    entry_type = pa.struct([("squared", pa.float64()), ("neighbour", pa.int64())])
    return queries.append_column(
        "found", pa.chunked_array(neighbours, pa.list_(entry_type))
    )
