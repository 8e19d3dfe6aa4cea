"""Detect benchmark contamination in a training corpus with suffix arrays, and drop the affected documents.

Each task splits its documents into shards of a few megabytes, builds a word-level suffix array per shard, and
binary-searches it for every suffix of every benchmark item. The corpus is searched without a shuffle; the
benchmark is broadcast in blocks of bounded size, with one pass over the corpus per block.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial, reduce
from itertools import count, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_max,
    coalesce,
    col,
    collect_set,
    expr,
    flatten,
    greatest,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_type

from marquee.llm.suffix_array import ITEM_END, find_maximal_matches
from marquee.llm.texts import (
    document_key,
    apply_text_udf,
    pack_row,
    plain_words,
    unpack_row,
    to_utf8,
)
from marquee.scratch import materialize

WINDOW_WORDS = 10
SHARD_BYTES = 6 << 20
# Soft limit: a benchmark block can exceed it by at most one item.
BLOCK_WORDS = 1 << 20

_UNKNOWN_WORD_ID = -1


class _BenchmarkBlock(NamedTuple):
    """Benchmark items concatenated into one array of word ids, with each item's offset in `starts`."""

    numbers: dict[bytes, int]
    symbols: np.ndarray
    starts: np.ndarray
    item_ids: list


def _build_block(items: list[tuple[object, list[bytes]]]) -> _BenchmarkBlock:
    vocab = defaultdict(count().__next__)
    symbols, starts = [], [0]
    for _, words in items:
        symbols += [*(vocab[word] for word in words), ITEM_END]
        starts.append(len(symbols))
    return _BenchmarkBlock(
        dict(vocab),
        np.array(symbols, np.int32),
        np.array(starts),
        [item_id for item_id, _ in items],
    )


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_words: int
) -> Iterator[_BenchmarkBlock]:
    """Yield the benchmark one block at a time. An empty benchmark yields a single empty block."""
    items, size = [], 0
    for item_id, text in benchmark.select("item_id", to_utf8("text")).toLocalIterator():
        if size >= block_words:
            yield _build_block(items)
            items, size = [], 0
        words = plain_words(bytes(text))
        items.append((item_id, words))
        size += len(words) + 1
    yield _build_block(items)


def _search_shard(
    shared: Broadcast, window: int, texts: list[bytes]
) -> list[tuple[int, list[tuple]]]:
    """Return each text's word count and its matches against the benchmark block broadcast in `shared`."""
    block = _BenchmarkBlock(*shared.value)
    encoded_texts = [
        np.fromiter(
            map(block.numbers.get, [*plain_words(text), b""], repeat(_UNKNOWN_WORD_ID)),
            np.int32,
        )
        for text in texts
    ]
    starts = np.cumsum([0, *map(len, encoded_texts)])
    symbols = np.concatenate(encoded_texts)
    # End-of-text markers and out-of-vocabulary words can never match, so assign each a unique symbol.
    unknown_positions = np.flatnonzero(symbols == _UNKNOWN_WORD_ID)
    symbols[unknown_positions] = len(block.numbers) + np.arange(len(unknown_positions))

    item_sizes = np.diff(block.starts)
    hits = find_maximal_matches(
        symbols,
        block.symbols,
        np.repeat(np.minimum(item_sizes - 1, window), item_sizes),
    )
    item_indices = block.starts.searchsorted(hits.test_start, "right") - 1
    text_indices = starts.searchsorted(hits.start, "right") - 1
    matches = [[] for _ in texts]
    max_end_by_item = defaultdict(int)
    for i in np.lexsort((hits.test_start, -hits.length, hits.start)):
        item_index = item_indices[i]
        text_index = text_indices[i]
        start = hits.start[i]
        length = hits.length[i]
        if start + length > max_end_by_item[item_index]:
            max_end_by_item[item_index] = start + length
            item_start = hits.test_start[i] - block.starts[item_index]
            matches[text_index].append(
                (
                    start - starts[text_index],
                    length,
                    block.item_ids[item_index],
                    item_start,
                )
            )
    return [
        (len(word_ids) - 1, text_matches)
        for word_ids, text_matches in zip(encoded_texts, matches)
    ]


def _search_benchmark_blocks(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int,
    block_words: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Return `doc`, `n_words` and `matches` for each combination of a `docs` row and a benchmark block."""
    if window < 1:
        raise ValueError("window must be at least 1")
    item_id_type = to_arrow_type(benchmark.schema["item_id"].dataType)
    match_type = pa.struct(
        {
            "start": pa.int64(),
            "length": pa.int64(),
            "item_id": item_id_type,
            "item_start": pa.int64(),
        }
    )
    return_type = pa.struct({"n_words": pa.int64(), "matches": pa.list_(match_type)})
    block_results = []
    for block in _iter_benchmark_blocks(benchmark, block_words):
        broadcast_block = docs.sparkSession.sparkContext.broadcast(tuple(block))
        search_col = apply_text_udf(
            text_column,
            partial(_search_shard, broadcast_block, window),
            return_type,
            SHARD_BYTES,
        )
        results = docs.select(
            document_key(id_column, text_column).alias("doc"), search_col.alias("found")
        )
        block_results.append(
            materialize(results.select("doc", "found.*"), "benchmark-matches")
        )
        broadcast_block.destroy()
    return reduce(DataFrame.unionByName, block_results)


def _count_covered_words(matches: Column) -> Column:
    """Count the words covered by at least one match. `matches` must be sorted by start."""

    def merge_interval(acc: Column, match: Column) -> Column:
        end = greatest(acc["end"], match["start"] + match["length"])
        word_count = acc["words"] + end - greatest(acc["end"], match["start"])
        return struct(word_count.alias("words"), end.alias("end"))

    return aggregate(
        matches, expr("named_struct('words', 0L, 'end', 0L)"), merge_interval
    )["words"]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = WINDOW_WORDS,
    block_words: int = BLOCK_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each document's id, `n_words`, `n_hit` (words covered by matches), `longest_match` and `matches`.

    `benchmark` must have `item_id` and `text` columns. A match is a verbatim sequence of at least `window` words
    from an item, or the whole of a shorter item, that is not contained in a longer match of the same item. It has
    a `start` in the document, a `length`, the `item_id` and an `item_start`. Offsets are zero-based, and offsets
    and lengths are measured in words. Words are runs of letters and digits, with ASCII letters lowercased.

    Null and empty texts in either input have no words and never match. Item ids may be null or duplicated.
    Rows of `docs` with the same id and text are deduplicated in the output.
    """
    block_results = _search_benchmark_blocks(
        docs, benchmark, window, block_words, id_column, text_column
    )
    doc_matches = block_results.groupBy("doc", "n_words").agg(
        sort_array(flatten(collect_set("matches"))).alias("matches")
    )
    return doc_matches.select(
        col("doc.id").alias(id_column),
        "n_words",
        _count_covered_words(col("matches")).alias("n_hit"),
        coalesce(array_max("matches.length"), lit(0)).alias("longest_match"),
        "matches",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = WINDOW_WORDS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows of `docs` in which `find_contamination` finds no match, preserving duplicate rows."""
    contaminated = _search_benchmark_blocks(
        docs, benchmark, window, BLOCK_WORDS, id_column, text_column
    ).where("size(matches) > 0")
    packed_docs = pack_row(docs, doc=document_key(id_column, text_column))
    return unpack_row(
        packed_docs.join(
            materialize(contaminated.select("doc"), "contaminated"), "doc", "left_anti"
        )
    )
