"""Near-duplicate document clustering with HyperMinHash sketches and locality-sensitive hashing (LSH).

Documents that match on a band of registers share a bucket. The similarity of a candidate pair is estimated from its
sketches and, if it may reach the threshold, verified on the full shingle sets. Only the groups are needed, so pairs
that are already connected are skipped, and an edge is emitted only when it merges two groups:

1. Documents with identical shingle sets are deduplicated.
2. Each document is compared with its most frequent bucket leader. This connects most of a group of near
   duplicates at a cost that is linear in its size.
3. Buckets that are still oversized are pruned of members that cannot match, and the rest are compared with the centre.
4. In buckets that still contain several groups, cross-group pairs are compared, so no edge is missed.

The last step runs in tiles, each a pair of blocks of bounded weight, which spreads a skewed bucket over many tasks.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    max_by,
    mode,
    monotonically_increasing_id,
    nullif,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from marquee.llm.crowds import hopeful_members
from marquee.llm.hyperminhash import (
    NUM_BUCKETS,
    Banding,
    compute_band_keys,
    choose_banding,
    estimate_jaccard,
    may_reach_threshold,
    shingle_set,
    sketch,
)
from marquee.llm.sieve import prefilter_by_bitmap, prefiltered_join
from marquee.llm.texts import (
    document_key,
    apply_text_udf,
    pack_row,
    unpack_row,
    to_utf8,
)
from marquee.operators.components import connected_components
from marquee.operators.joins import lookup_join
from marquee.scratch import materialize, materialize_with_metrics

# A document's weight is its shingle count plus its register count, so a block holds at most about 1,000 documents.
BLOCK_WEIGHT = 1 << 18
# Above this many blocks outside a bucket's heaviest group, pruning the bucket costs less than the tiles it saves.
CROWD_BLOCKS = 4

_SKETCH = pa.struct(
    {
        "size": pa.int64(),
        "digest": pa.binary(),
        "registers": pa.binary(),
        "buckets": pa.list_(pa.int64()),
    }
)
# A tile compares the documents of block `first` (the probe side) with those of block `second` (the target side).
_TILE = ("bucket", "band", "first", "second")


def _sketch_texts(width: int, banding: Banding, texts: list[bytes]) -> list[tuple]:
    shingle_sets = [shingle_set(text, width) for text in texts]
    registers = np.stack([sketch(shingles) for shingles in shingle_sets])
    return [
        (
            len(shingles),
            xxhash.xxh3_128_digest(shingles.tobytes()),
            row.tobytes(),
            band_keys,
        )
        for shingles, row, band_keys in zip(
            shingle_sets, registers, compute_band_keys(registers, banding)
        )
    ]


def _meets_jaccard_threshold(
    threshold: float, probe: np.ndarray, targets: list[np.ndarray]
) -> np.ndarray:
    """Return whether the exact Jaccard similarity of the sorted set `probe` to each target is at least `threshold`."""
    ratio = Fraction(threshold).limit_denominator(10**6)
    target_shingles = np.concatenate(targets)
    sizes = np.array([len(target) for target in targets])
    in_probe = (
        probe.take(probe.searchsorted(target_shingles), mode="clip") == target_shingles
    )
    intersection_sizes = np.add.reduceat(
        in_probe, np.cumsum(sizes) - sizes, dtype=np.int64
    )
    return ratio.denominator * intersection_sizes >= ratio.numerator * (
        len(probe) + sizes - intersection_sizes
    )


def _verify_leader_pairs(
    threshold: float, width: int, pairs: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the (`node`, `leader`) pairs whose contents (`own`, `theirs`) pass the estimated and exact checks."""
    cached_shingle_set = lru_cache(1)(shingle_set)

    def is_match(doc: dict, leader: dict) -> bool:
        registers = np.frombuffer(
            doc["registers"] + leader["registers"], np.uint16
        ).reshape(2, NUM_BUCKETS)
        estimate = estimate_jaccard(
            registers[0], doc["size"], registers[1:], np.array([leader["size"]])
        )
        if not may_reach_threshold(threshold, *estimate).item():
            return False
        return _meets_jaccard_threshold(
            threshold,
            cached_shingle_set(leader["text"], width),
            [shingle_set(doc["text"], width)],
        ).item()

    for batch in pairs:
        mask = [
            is_match(doc.as_py(), leader.as_py())
            for doc, leader in zip(batch["own"], batch["theirs"])
        ]
        yield batch.select(["node", "leader"]).filter(pa.array(mask, pa.bool_()))


def _iter_candidate_pairs(
    tile: pa.Table, groups: np.ndarray, threshold: float
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each probe row with the target rows in other `groups` whose estimated similarity may reach `threshold`.

    Pairs that also share an earlier band are handled by that band. The caller may merge `groups` during iteration.
    """
    band, first, second = (tile[name][0].as_py() for name in _TILE[1:])
    blocks = tile["block"].to_numpy()
    sizes = tile["size"].to_numpy()
    registers = np.frombuffer(
        b"".join(tile["registers"].to_pylist()), np.uint16
    ).reshape(-1, NUM_BUCKETS)
    earlier_buckets = (
        tile["buckets"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(tile), -1)[:, :band]
    )
    target_rows = np.flatnonzero(blocks == second)
    for row in np.flatnonzero(blocks == first):
        candidates = target_rows[target_rows > row] if first == second else target_rows
        candidates = candidates[groups[candidates] != groups[row]]
        candidates = candidates[
            (earlier_buckets[candidates] != earlier_buckets[row]).all(axis=1)
        ]
        estimates = estimate_jaccard(
            registers[row], sizes[row], registers[candidates], sizes[candidates]
        )
        candidates = candidates[may_reach_threshold(threshold, *estimates)]
        if len(candidates):
            yield row, candidates


def _prefilter_tile(threshold: float, tile: pa.Table) -> pa.Table:
    """Filter a tile to the rows in at least one candidate pair, so that only their texts are fetched."""
    mask = np.zeros(len(tile), bool)
    for row, candidates in _iter_candidate_pairs(
        tile, tile["group"].to_numpy(), threshold
    ):
        mask[row] = mask[candidates] = True
    return tile.filter(mask)


def _verify_tile(threshold: float, width: int, tile: pa.Table) -> pa.Table:
    """Return edges between a tile's groups, verified on full shingle sets. There are fewer edges than input rows."""
    shingle_sets = [shingle_set(text, width) for text in tile["text"].to_pylist()]
    groups = tile["group"].to_numpy().copy()
    edges = []
    for row, candidates in _iter_candidate_pairs(tile, groups, threshold):
        is_similar = _meets_jaccard_threshold(
            threshold, shingle_sets[row], [shingle_sets[index] for index in candidates]
        )
        for group in np.unique(groups[candidates[is_similar]]):
            edges.append({"one": groups[row], "other": group})
            groups[groups == group] = groups[row]
    return pa.Table.from_pylist(
        edges, pa.schema({"one": pa.int64(), "other": pa.int64()})
    )


def _find_candidates(distinct_sketches: DataFrame, block_weight: int) -> DataFrame:
    """Return each document that shares a bucket, with its `shared` buckets and its most frequent `leader`."""
    weight = least(col("size") + NUM_BUCKETS, lit(block_weight)).alias("weight")
    banded = distinct_sketches.select(
        "doc", "node", weight, posexplode("buckets").alias("band", "bucket")
    )
    buckets = banded.groupBy("bucket").agg(
        F.min("node").alias("leader"), count("*").alias("members")
    )
    leaders = materialize(
        buckets.filter("members > 1").drop("members"), "bucket-leaders"
    )
    collisions_by_doc = prefiltered_join(banded, leaders, "bucket").groupBy(
        "doc", "node", "weight"
    )
    return collisions_by_doc.agg(
        collect_list(struct("band", "bucket")).alias("shared"),
        mode(nullif("leader", "node"), deterministic=True).alias("leader"),
    )


def _compute_leader_merges(
    contents: DataFrame, threshold: float, width: int
) -> DataFrame:
    """Map each node that matches its leader (`group`) to the root of its leader chain (`merged`) by pointer jumping."""
    content = struct("size", "registers", "text")
    followers = contents.filter("leader IS NOT NULL").select(
        "node", "leader", content.alias("own")
    )
    leaders = contents.select(col("node").alias("leader"), content.alias("theirs"))
    size_columns = ("own.size", "theirs.size")
    pairs = lookup_join(followers, leaders, ["leader"], "inner").filter(
        least(*size_columns) + 1 > threshold * greatest(*size_columns)
    )
    edges = pairs.mapInArrow(
        partial(_verify_leader_pairs, threshold, width), "node bigint, leader bigint"
    )
    edges, metrics = materialize_with_metrics(edges, "leader-links", moved=count("*"))
    while metrics["moved"]:
        two_hop = lookup_join(
            edges, edges.selectExpr("node AS leader", "leader AS further"), ["leader"]
        )
        compressed = two_hop.selectExpr(
            "node",
            "coalesce(further, leader) AS leader",
            "further IS NOT NULL AS moved",
        )
        edges, metrics = materialize_with_metrics(
            compressed, "leader-links", moved=count_if("moved")
        )
    return edges.selectExpr("node AS group", "leader AS merged")


def _find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each `group` that `edges` connect to a smaller id to the smallest id in its component (`merged`)."""
    return connected_components(edges, *edges.columns).selectExpr(
        "node AS group", "root AS merged"
    )


def _tile_merges(
    tiles: DataFrame, contents: DataFrame, threshold: float, width: int
) -> DataFrame:
    """Compare the documents within each tile and return the resulting group merges."""
    sketched = lookup_join(
        tiles,
        contents.select("node", "size", "registers", "buckets"),
        ["node"],
        "inner",
    )
    prefiltered = sketched.groupBy(*_TILE).applyInArrow(
        lambda tile: _prefilter_tile(threshold, tile), sketched.schema
    )
    edges = (
        lookup_join(prefiltered, contents.select("node", "text"), ["node"], "inner")
        .groupBy(*_TILE)
        .applyInArrow(
            lambda tile: _verify_tile(threshold, width, tile),
            "one bigint, other bigint",
        )
    )
    return _find_connected_components(edges)


def _apply_merges(rows: DataFrame, merges: DataFrame) -> DataFrame:
    return (
        lookup_join(rows, merges, ["group"])
        .withColumn("group", coalesce("merged", "group"))
        .drop("merged")
    )


def _count_blocks(weight: Column, block_weight: int) -> Column:
    return ceil(weight / block_weight).cast("int")


def _assign_block(block_count_column: str) -> Column:
    return pmod(xxhash64("node"), col(block_count_column)).cast("int")


def _find_mixed_buckets(members: DataFrame, block_weight: int) -> DataFrame:
    """Return multi-group buckets, with block counts for the `heaviest` group (`heavy`) and the rest (`light`)."""
    weight = col("weight")
    return (
        members.groupBy("bucket", "group")
        .agg(F.sum(weight).alias("weight"))
        .groupBy("bucket")
        .agg(
            max_by("group", struct(weight, "group")).alias("heaviest"),
            _count_blocks(F.max(weight), block_weight).alias("heavy"),
            _count_blocks(F.sum(weight) - F.max(weight), block_weight).alias("light"),
        )
        .filter("light > 0")
    )


def _build_cross_group_tiles(members: DataFrame, mixed_buckets: DataFrame) -> DataFrame:
    """Build tiles that cover every cross-group pair of members in each of the `mixed_buckets`.

    The heaviest group is assigned the last blocks, which are never on the probe side and so are never compared
    with each other.
    """
    in_heaviest = col("group") == col("heaviest")
    block = when(in_heaviest, col("light") + _assign_block("heavy")).otherwise(
        _assign_block("light")
    )
    num_paired_blocks = col("light") + when(in_heaviest, 0).otherwise(col("heavy"))
    replicated = lookup_join(members, mixed_buckets, ["bucket"], "inner").select(
        "bucket",
        "band",
        "node",
        "group",
        block.alias("block"),
        explode(sequence(lit(0), num_paired_blocks - 1)),
    )
    return replicated.withColumns(
        {"first": least("block", "col"), "second": greatest("block", "col")}
    ).drop("col")


def _prune_oversized_buckets(
    members: DataFrame,
    merges: DataFrame,
    crowded: DataFrame,
    contents: DataFrame,
    threshold: float,
    width: int,
) -> tuple[DataFrame, DataFrame]:
    """Prune unmatchable members of `crowded` buckets, compare the rest with their centres, and update the merges."""
    viable_members = hopeful_members(
        lookup_join(members, crowded, ["bucket"], "left_semi"),
        contents,
        threshold,
        width,
    )
    centres = viable_members.groupBy("node").agg(
        nullif(F.min("centre")["node"], col("node")).alias("leader")
    )
    centre_merges = _compute_leader_merges(
        contents.drop("leader").join(centres, "node"), threshold, width
    )
    merges = _find_connected_components(merges.unionByName(centre_merges))
    remaining = lookup_join(members, crowded, ["bucket"], "left_anti").unionByName(
        viable_members.drop("centre")
    )
    return materialize(_apply_merges(remaining, merges), "thinned-members"), merges


def _compute_merges(
    candidates: DataFrame,
    contents: DataFrame,
    threshold: float,
    width: int,
    block_weight: int,
) -> tuple[DataFrame, DataFrame]:
    """Return the node merges from leader and centre comparisons, and the subsequent group merges from tiles."""
    merges = _compute_leader_merges(contents, threshold, width)
    members = _apply_merges(
        candidates.selectExpr("node", "weight", "shared", "node AS group"), merges
    )
    members = materialize(members, "bucket-members").select(
        "node", "weight", "group", inline("shared")
    )
    is_oversized = col("light") > CROWD_BLOCKS
    mixed_buckets, metrics = materialize_with_metrics(
        _find_mixed_buckets(members, block_weight),
        "mixed",
        crowded=count_if(is_oversized),
    )
    if metrics["crowded"]:
        members, merges = _prune_oversized_buckets(
            members,
            merges,
            mixed_buckets.filter(is_oversized).select("bucket"),
            contents,
            threshold,
            width,
        )
        mixed_buckets = _find_mixed_buckets(members, block_weight)
    return merges, _tile_merges(
        _build_cross_group_tiles(members, mixed_buckets), contents, threshold, width
    )


def _deduplicate_by_doc(rows: DataFrame, join_target: DataFrame) -> DataFrame:
    """Keep one row per `doc`, casting the key to its type in `join_target` so that the join reuses this shuffle."""
    return rows.withColumn(
        "doc", col("doc").cast(join_target.schema["doc"].dataType)
    ).dropDuplicates(["doc"])


def _assign_groups(
    texts: DataFrame, width: int, threshold: float, block_weight: int
) -> DataFrame:
    """Return each row's `doc` key, its shingle set `size` and the `first` document of its group."""
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingle_words must be at least 1, and threshold above 0 and at most 1"
        )
    sketch_expr = apply_text_udf(
        "text", partial(_sketch_texts, width, choose_banding(threshold)), _SKETCH
    )
    sketched = texts.select("doc", sketch_expr.alias("sketch")).select(
        "doc", "sketch.*"
    )
    # Assign node ids while materializing, so that a task retry cannot renumber rows already used downstream.
    sketches = materialize(
        sketched.withColumn("node", monotonically_increasing_id()), "sketches"
    )
    non_empty = sketches.filter("size > 0")
    representatives = non_empty.groupBy("digest").agg(F.min("node").alias("group"))
    exact_groups = lookup_join(
        non_empty.select("doc", "size", "digest", "node"),
        representatives,
        ["digest"],
        "inner",
    )
    exact_groups = materialize(exact_groups.drop("digest"), "copies")

    distinct_sketches = non_empty.join(
        exact_groups.filter("node != group"), "node", "left_anti"
    )
    candidates = materialize(
        _find_candidates(distinct_sketches, block_weight), "candidates"
    )
    # Recomputing the candidates' sketches is cheaper than fetching them with another join.
    candidate_texts = _deduplicate_by_doc(
        prefilter_by_bitmap(texts, candidates, "doc"), candidates
    ).join(candidates, "doc")
    contents = candidate_texts.withColumn("sketch", sketch_expr).select(
        "node", "leader", "text", "sketch.*"
    )
    contents = materialize(contents.drop("digest"), "contents")

    leader_merges, tile_merges = _compute_merges(
        candidates, contents, threshold, width, block_weight
    )
    grouped = materialize(
        _apply_merges(
            _apply_merges(exact_groups.drop("node"), leader_merges), tile_merges
        ),
        "groups",
    )
    first_docs = grouped.groupBy("group").agg(F.min("doc").alias("first"))
    empty_docs = sketches.filter("size = 0").selectExpr("doc", "size", "doc AS first")
    return (
        lookup_join(grouped, first_docs, ["group"], "inner")
        .drop("group")
        .unionByName(empty_docs)
    )


def _select_keyed_texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    return docs.select(
        document_key(id_column, text_column).alias("doc"),
        to_utf8(text_column).alias("text"),
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_weight: int = BLOCK_WEIGHT,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, `n_shingles`, `component_id` and `kept` flag for each row of `docs`.

    Two documents match if the Jaccard similarity of their sets of `shingle_words`-word shingles is at least
    `threshold`. Words are split on whitespace, and a shorter text forms a single shingle. A group is a connected
    component of matches; its smallest id (nulls first) is the `component_id` and identifies the kept document.
    Texts that are null or have no words never match. Rows with the same id and text get the same result.
    `block_weight` only affects task size.
    """
    return _assign_groups(
        _select_keyed_texts(docs, id_column, text_column),
        shingle_words,
        threshold,
        block_weight,
    ).select(
        col("doc.id").alias(id_column),
        col("size").alias("n_shingles"),
        col("first.id").alias("component_id"),
        (col("doc") == col("first")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the documents that `find_near_duplicate_groups` marks as kept, deduplicated by id and text."""
    grouped = _assign_groups(
        _select_keyed_texts(docs, id_column, text_column),
        shingle_words,
        threshold,
        BLOCK_WEIGHT,
    )
    rows = _deduplicate_by_doc(
        pack_row(docs, doc=document_key(id_column, text_column)), grouped
    )
    return unpack_row(rows.join(grouped.filter("doc = first"), "doc", "left_semi"))
