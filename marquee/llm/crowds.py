"""Prune oversized LSH buckets whose members overlap heavily but are not near-duplicates of one representative.

Pages generated from the same template land in the same buckets, where all-pairs comparison would be quadratic.
A shingle is private if it occurs in only one group across these buckets: for any pair from different groups it
adds to the union but never to the intersection. One count per document therefore gives a guaranteed upper bound
on its Jaccard similarity to every member of another group.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, struct

from marquee.llm.hyperminhash import shingle_set
from marquee.llm.sieve import prefiltered_join
from marquee.llm.texts import apply_text_udf
from marquee.operators.joins import lookup_join
from marquee.scratch import materialize


def _build_shingle_sets(width: int, texts: list[bytes]) -> list[np.ndarray]:
    return [shingle_set(text, width).view(np.int64) for text in texts]


def _count_private_shingles(texts: DataFrame, width: int) -> DataFrame:
    """Return the set `size` and `private` shingle count of each `node` that shares a shingle with another group."""
    shingle_sets = apply_text_udf(
        "text", partial(_build_shingle_sets, width), pa.list_(pa.int64())
    )
    shingles = texts.select(
        "node", "group", "size", explode(shingle_sets).alias("shingle")
    )
    shingle_flags = shingles.groupBy("shingle").agg(
        (F.min("group") < F.max("group")).alias("several")
    )
    shared_shingles = materialize(
        shingle_flags.filter("several").select("shingle"), "public-shingles"
    )
    by_node = prefiltered_join(shingles, shared_shingles, "shingle").groupBy(
        "node", "size"
    )
    return materialize(
        by_node.agg((col("size") - count("*")).alias("private")), "private-counts"
    )


def hopeful_members(
    members: DataFrame, contents: DataFrame, threshold: float, width: int
) -> DataFrame:
    """Filter `members` to rows whose `node` could reach `threshold` with a node of another `group` in its `bucket`.

    Adds the bucket's `centre`: a struct of the `private` count and `node` of the member with the fewest private
    shingles, which is the most likely source of the others. `contents` provides the `size` and `text` of every node.
    """
    texts = contents.select("node", "size", "text").join(
        members.select("node", "group").distinct(), "node"
    )
    with_counts = lookup_join(
        members,
        _count_private_shingles(materialize(texts, "crowd-texts"), width),
        ["node"],
        "inner",
    )
    centres = with_counts.groupBy("bucket").agg(
        F.min(struct("private", "node")).alias("centre")
    )
    max_overlap = col("size") - col("private")
    min_union = col("size") + col("centre.private")
    candidates = lookup_join(with_counts, centres, ["bucket"], "inner").filter(
        max_overlap + 1 > threshold * min_union
    )
    return materialize(candidates.select(*members.columns, "centre"), "hopeful-members")
