"""Split words at the forced boundaries of a BPE vocabulary and merge the fragments independently.

If two bytes are never adjacent in any token, no merge can join them. Splitting words between all such pairs
yields short, independent fragments, so one vectorised pass can apply the next merge to thousands of them.
"""

import heapq

import numpy as np
import pandas as pd

# Vectorised merging scans a fragment once per merge, so longer fragments are cheaper with a priority queue.
LONG_FRAGMENT_THRESHOLD = 128

# Byte-level vocabularies map every byte to a code point below this value.
_CHARACTERS = 324
_DELETED = -1


class MergeTable:
    """Lookup tables built from the `model` section of a tokenizer file, for encoding words in batches."""

    def __init__(self, model: dict) -> None:
        vocab = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        pairs = parse_merge_pairs(model)
        self.rank_of = {
            (vocab[left], vocab[right]): rank
            for rank, (left, right) in enumerate(pairs)
        }
        self.packed_pairs = pd.Index(
            [left << 32 | right for left, right in self.rank_of], np.int64
        )
        self.results = np.array(
            [vocab[left + right] for left, right in pairs], np.int64
        )
        self.inner_ids, self.final_ids = (
            np.array(
                [vocab.get(chr(code) + ending, _DELETED) for code in range(_CHARACTERS)]
            )
            for ending in ("", suffix)
        )
        # Tokens never contain a literal space, so the pairs formed with this separator are never looked up.
        token_chars = _to_code_points(
            " ".join(token.removesuffix(suffix) for token in vocab)
        ).clip(max=_CHARACTERS)
        self.joinable = np.zeros((_CHARACTERS + 1, _CHARACTERS + 1), bool)
        self.joinable[token_chars[:-1], token_chars[1:]] = True

    def fragments(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the token id and the (non-decreasing) fragment index of each byte in `words`."""
        codes = _to_code_points("".join(words))
        ends = np.cumsum([len(word) for word in words], dtype=np.intp) - 1
        ids = self.inner_ids[codes]
        ids[ends] = self.final_ids[codes[ends]]
        split_after = ~self.joinable[codes, np.roll(codes, -1)]
        split_after[ends] = True
        return ids, np.cumsum(split_after) - split_after

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of `words` and the starting byte offset of each token."""
        ids, fragment_ids = self.fragments(words)
        sizes = np.bincount(fragment_ids)
        self._merge_side_by_side(
            ids,
            fragment_ids,
            np.flatnonzero(sizes[fragment_ids] <= LONG_FRAGMENT_THRESHOLD),
        )
        for end, size in zip(
            np.cumsum(sizes)[sizes > LONG_FRAGMENT_THRESHOLD],
            sizes[sizes > LONG_FRAGMENT_THRESHOLD],
        ):
            ids[end - size : end] = self._merge_by_queue(ids[end - size : end].tolist())
        starts = np.flatnonzero(ids != _DELETED)
        return ids[starts], starts

    def _merge_side_by_side(
        self, ids: np.ndarray, fragment_ids: np.ndarray, positions: np.ndarray
    ) -> None:
        """Merge the fragments at `positions` in place, applying each one's lowest-ranked merge per vectorised pass."""
        no_merge = len(self.results)
        while len(positions):
            tokens = ids[positions]
            indices = np.arange(len(positions))
            is_start = np.diff(fragment_ids[positions], prepend=-1) > 0
            ranks = self.packed_pairs.get_indexer(tokens << 32 | np.roll(tokens, -1))
            ranks[(ranks < 0) | np.roll(is_start, -1)] = no_merge
            min_ranks = np.minimum.reduceat(ranks, np.flatnonzero(is_start))[
                np.cumsum(is_start) - 1
            ]
            merge_mask = (ranks == min_ranks) & (min_ranks < no_merge)
            # In a run like "aaaa" the selected pairs overlap, so merge every other one, starting from the left.
            merge_mask &= (
                indices - np.maximum.accumulate(np.where(merge_mask, -1, indices))
            ) & 1 == 1
            delete_mask = np.roll(merge_mask, 1)
            ids[positions[merge_mask]], ids[positions[delete_mask]] = (
                self.results[ranks[merge_mask]],
                _DELETED,
            )
            positions = positions[(min_ranks < no_merge) & ~delete_mask]

    def _merge_by_queue(self, ids: list[int]) -> list[int]:
        """Apply the same merges to a single fragment using a priority queue, in O(n log n)."""
        queue = [
            (self.rank_of[pair], pos)
            for pos, pair in enumerate(zip(ids, ids[1:]))
            if pair in self.rank_of
        ]
        heapq.heapify(queue)
        ids = [*ids, _DELETED]
        prev_pos = list(range(-1, len(ids)))
        next_pos = list(range(1, len(ids) + 1))
        while queue:
            rank, left = heapq.heappop(queue)
            right = next_pos[left]
            if self.rank_of.get((ids[left], ids[right])) == rank:
                ids[left], ids[right] = int(self.results[rank]), _DELETED
                next_pos[left] = next_pos[right]
                prev_pos[next_pos[left]] = left
                for first, second in ((prev_pos[left], left), (left, next_pos[left])):
                    if (ids[first], ids[second]) in self.rank_of:
                        heapq.heappush(
                            queue, (self.rank_of[ids[first], ids[second]], first)
                        )
        return ids[:-1]


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def parse_merge_pairs(model: dict) -> list[list[str]]:
    """Return the token pair of each merge in rank order. Older files store a pair as one space-separated string."""
    return [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    ]
