"""Shards of near-equal bytes by histogram sort (Kale and Krishnan, 1993), in built-in functions only.

Rows are ordered by a point (key, tie). Each pass counts the exact bytes between candidate boundaries, the
probes, over all partitions, and puts finer probes wherever a splitter is still too far from its goal. The
passes read three numbers per row; the rows themselves are exchanged once, when the splitters are settled.

A shard is cut further into parts, one task each. The histogram tells how many rows precede every part, so
slots are numbered without bringing a whole shard together.
"""

import json
from bisect import bisect_right
from collections import Counter
from itertools import accumulate
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    expr,
    from_json,
    get,
    length,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
)

from marquee.llm.texts import pack_row, unpack_row, to_utf8
from marquee.scratch import materialize

ROW_OVERHEAD_BYTES = 8
PART_BYTES = 16 << 20
# These bound what a pass collects. Beyond them parts grow larger and passes more numerous.
MAX_PARTS = 1 << 16
MAX_NEW_PROBES = 1 << 17
PROBES_PER_SPLITTER = 64

_MIN_INT64 = -(1 << 63)


class Point(NamedTuple):
    key: int
    tie: int


class Splitter(NamedTuple):
    point: Point
    rows_below: int


def _array_literal(values: list, kind: str) -> Column:
    """A long array literal, sent to the JVM as one text."""
    return from_json(lit(json.dumps(values)), f"array<{kind}>")


def _rank_among_probes(probes: list[Point]) -> Column:
    """How many of the sorted `probes` lie at or below a row's point, by binary search."""
    table = _array_literal(
        [probe._asdict() for probe in probes], "struct<key: bigint, tie: bigint>"
    )
    steps = _array_literal(
        [1 << bit for bit in reversed(range(len(probes).bit_length()))], "int"
    )
    point = struct("key", "tie")
    return aggregate(
        steps,
        lit(0),
        lambda rank, step: when(
            get(table, rank + step - 1) <= point, rank + step
        ).otherwise(rank),
    )


def _build_histogram(points: DataFrame, probes: list[Point]) -> list[Row]:
    """The occupied bins between `probes`, in order, with their exact contents and extents."""
    bins = points.groupBy(_rank_among_probes(probes).alias("rank")).agg(
        F.sum("size").alias("bytes"),
        F.count("*").alias("rows"),
        F.max("size").alias("largest"),
        array(F.min("key"), F.max("key")).alias("keys"),
        array(F.min("tie"), F.max("tie")).alias("ties"),
    )
    return sorted(bins.collect())


def _refine_probes(crowded: Row, count: int) -> set[Point]:
    """Evenly spaced probes among the keys of a bin or, if it has one key, among its ties."""

    def between(low: int, high: int) -> set[int]:
        return {
            low + 1 + (high - low) * step // (count + 1)
            for step in range(1, count + 1)
            if low < high
        }

    among_keys = {Point(key, _MIN_INT64) for key in between(*crowded["keys"])}
    return among_keys or {
        Point(crowded["keys"][0], tie) for tie in between(*crowded["ties"])
    }


def _find_splitters(
    points: DataFrame, shards: int, tolerance: float, part_bytes: int
) -> tuple[list[Splitter], int]:
    """Where each part but the first begins, and the parts per shard. Parts after the last row are left out."""
    probes: list[Point] = []
    bins = _build_histogram(points, probes)
    if not bins:
        return [], 1
    total, largest = bins[0].bytes, bins[0].largest
    per_shard = max(1, min(ceil(total / shards / part_bytes), MAX_PARTS // shards))
    parts = shards * per_shard
    while True:
        starts = [
            probes[each.rank - 1] if each.rank else Point(_MIN_INT64, _MIN_INT64)
            for each in bins
        ]
        bytes_below = [0, *accumulate(each.bytes for each in bins)]
        nearest, brackets, unsettled = [], set(), Counter()
        for part in range(1, parts):
            goal = total * part // parts
            holder = bisect_right(bytes_below, goal) - 1
            miss, edge = min(
                (abs(bytes_below[edge] - goal), edge) for edge in (holder, holder + 1)
            )
            slack = (
                total / parts / 4 if part % per_shard else tolerance * total / shards
            )
            if len(set(bins[holder]["keys"])) == 1:
                slack = max(slack, largest / 2)
            if miss > slack:
                unsettled[holder] += 1
            nearest.append(edge)
            brackets.update(starts[holder : holder + 2])
        density = max(
            1, min(PROBES_PER_SPLITTER, MAX_NEW_PROBES // max(1, unsettled.total()))
        )
        finer = set().union(
            *(
                _refine_probes(bins[at], density * goals)
                for at, goals in unsettled.items()
            )
        )
        if not finer:
            rows_below = [0, *accumulate(each.rows for each in bins)]
            return [
                Splitter(starts[edge], rows_below[edge])
                for edge in nearest
                if edge < len(bins)
            ], per_shard
        probes = sorted(brackets | finer)
        bins = _build_histogram(points, probes)


def assign_shards(
    docs: DataFrame,
    shards: int,
    *,
    key: Column | None = None,
    tolerance: float = 0.001,
    part_bytes: int = PART_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Sort `docs` into `shards` ranges of near-equal bytes, adding `size`, `shard` and a gapless `slot`.

    `size` is the text's UTF-8 bytes, none if it is null, plus 8. `key` is any deterministic integer, nulls
    first. By default it is a hash of the text, which mixes the corpus and keeps equal texts side by side.

    Each boundary lies within `tolerance` shard sizes of its goal, or within half of the largest row. Rows of
    one key are parted, by a hash of id and text, only where that cannot be met otherwise. Rows that repeat key,
    id and text all stay, in one shard. A shard may be empty if rows are few or one outweighs a shard.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    order = xxhash64(text_column) if key is None else key
    placed = pack_row(
        docs,
        key=coalesce(order.cast("bigint"), lit(_MIN_INT64)),
        tie=xxhash64(id_column, text_column),
        size=length(to_utf8(text_column)).cast("bigint") + ROW_OVERHEAD_BYTES,
    )
    points = materialize(placed.drop("row"), "shard-points")
    splitters, per_shard = _find_splitters(points, shards, tolerance, part_bytes)
    rows_below = [0, *(splitter.rows_below for splitter in splitters)]
    first_slots = [
        rows - rows_below[part - part % per_shard]
        for part, rows in enumerate(rows_below)
    ]

    parted = placed.withColumn(
        "part", _rank_among_probes([splitter.point for splitter in splitters])
    )
    place_in_part = (
        row_number().over(Window.partitionBy("part").orderBy("key", "tie")) - 1
    )
    numbered = parted.repartitionById(shards * per_shard, "part").withColumn(
        "place", place_in_part
    )
    return unpack_row(
        numbered,
        size=col("size"),
        shard=expr(f"part div {per_shard}").cast("int"),
        slot=get(_array_literal(first_slots, "bigint"), "part") + col("place"),
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Store the result of `assign_shards` in a new folder, as `shard=<n>` folders of files in slot order."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
