"""An exact edit-distance join that avoids all-pairs comparison within a block.

Each target name is split into segments. Two edits can affect at most two of them, so the others appear
unchanged, slightly shifted, in any name within that distance. For each choice of edited segments, both sides
emit a signature of the intact ones, and only names that share a signature are compared. This extends
the partition filter of Li, Deng, Wang and Feng, "PASS-JOIN" (2011), to signatures covering most of a name.

A signature can still be skewed, for example by the names of a long series. Such names can only differ in their
edited segments, so that remainder is recursively split and hashed in the same way until the skew is resolved.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    floor,
    get,
    inline,
    least,
    levenshtein,
    lit,
    sequence,
    struct,
    substr,
    when,
    xxhash64,
)

from marquee.operators.joins import lookup_join, tiled_join
from marquee.scratch import materialize, materialize_with_metrics
from marquee.session import shuffle_partitions

MAX_EDITS = 2
SEGMENTS = 5

# A signature is skewed above this many pairs per name, which is roughly the cost of another round of signatures.
MAX_PAIRS_PER_NAME = 40


def _edit_patterns(edits: int, length_deltas: Sequence[int]) -> str:
    """Build a SQL array of the ways to edit `edits` segments, each changing length by one of `length_deltas`.

    An unused edit points past the last segment. Two edits in one segment are covered by marking it and an
    adjacent segment as edited, and for adjacent segments only the total length change matters.
    """
    patterns = set()
    for edited_segments in combinations(range(SEGMENTS), edits):
        for deltas in product(length_deltas, repeat=edits):
            first, second = (*edited_segments, SEGMENTS, SEGMENTS)[:MAX_EDITS]
            shift = deltas[0] if deltas and second > first + 1 else 0
            patterns.add((first, second, shift, sum(deltas)))
    structs = ", ".join(f"struct{pattern}" for pattern in sorted(patterns))
    return f"array({structs})"


def _with_signatures(names: DataFrame, length_deltas: Sequence[int]) -> DataFrame:
    """Emit one row per name and edit pattern, hashing intact segments into `signature` and keeping edited ones as `rest`.

    `room` is the length of `rest` on the target side.
    """
    remainder = col("rest")
    shift = col("shift")
    length_delta = col("growth")
    first, second = col("first"), col("second")
    target_length = col("length") - length_delta

    def offset_of(segment: Column) -> Column:
        return floor(least(segment, lit(SEGMENTS)) * target_length / SEGMENTS).cast(
            "int"
        )

    def substring(start: Column, end: Column) -> Column:
        return substr(remainder, start + 1, end - start)

    head = F.left(remainder, offset_of(first))
    middle = substring(offset_of(first + 1) + shift, offset_of(second) + shift)
    tail_start = offset_of(second + 1) + length_delta
    edited = when(
        second == first + 1, substring(offset_of(first), tail_start)
    ).otherwise(
        concat(
            substring(offset_of(first), offset_of(first + 1) + shift),
            substring(offset_of(second) + shift, tail_start),
        )
    )
    intact = (head, middle, F.right(remainder, target_length - offset_of(second + 1)))
    patterns = get(
        array(
            *(
                expr(_edit_patterns(edits, length_deltas))
                for edits in range(MAX_EDITS + 1)
            )
        ),
        "edits",
    )
    signature_cols = {
        "signature": xxhash64("signature", first, second, target_length, *intact),
        "rest": edited,
        "room": offset_of(first + 1)
        - offset_of(first)
        + offset_of(second + 1)
        - offset_of(second),
    }
    # Repartition explicitly: Spark would size tasks by the input names, not the much larger exploded output.
    return (
        names.repartition(shuffle_partitions(names.sparkSession))
        .withColumn("length", F.length(remainder))
        .select("*", inline(patterns).alias("first", "second", "shift", "growth"))
        .withColumns(signature_cols)
        .drop("length", "first", "second", "shift", "growth")
    )


def _find_skewed_signatures(
    probes: DataFrame, targets: DataFrame, max_pairs_per_name: int
) -> DataFrame:
    """Return each skewed `signature` and whether its remainders are long enough to split again (`divisible`)."""
    signatures = probes.selectExpr(
        "signature", "true AS is_probe", "room > edits AS divisible"
    ).unionByName(
        targets.selectExpr(
            "signature", "false AS is_probe", "room > edits AS divisible"
        )
    )
    pair_count = count_if("is_probe").cast("double") * count_if(~col("is_probe"))
    is_skewed = (pair_count > max_pairs_per_name * count("*")).alias("crowded")
    return (
        signatures.groupBy("signature", "divisible")
        .agg(is_skewed)
        .filter("crowded")
        .drop("crowded")
    )


def generate_candidate_pairs(
    probes: DataFrame,
    targets: DataFrame,
    blocking_cols: Sequence[str],
    chars_per_edit: int,
    max_pairs_per_name: int = MAX_PAIRS_PER_NAME,
) -> DataFrame:
    """Return candidate pairs as `probe` and `target` structs, with the number of `edits` the probe is allowed."""
    length, edits = F.length("name"), col("edits")

    def init_signatures(names: DataFrame, side: str) -> DataFrame:
        row = struct(*names.drop("edits").columns).alias(side)
        return names.select(
            row,
            edits,
            xxhash64(*blocking_cols, edits).alias("signature"),
            col("name").alias("rest"),
        )

    allowed_edits = least(floor(length / chars_per_edit), lit(MAX_EDITS)).cast("int")
    length_filter = (length >= edits * (chars_per_edit - 1)) & (
        (edits == MAX_EDITS) | (length < (edits + 1) * chars_per_edit + edits)
    )
    exploded_targets = targets.withColumn(
        "edits", explode(sequence(lit(0), lit(MAX_EDITS)))
    )
    probe_sigs = init_signatures(probes.withColumn("edits", allowed_edits), "probe")
    target_sigs = init_signatures(exploded_targets.filter(length_filter), "target")

    pair_dfs, join_key = [], ["signature"]
    while True:
        probe_sigs, target_sigs = _with_signatures(
            probe_sigs, (-1, 0, 1)
        ), _with_signatures(target_sigs, (0,))
        skewed, metrics = materialize_with_metrics(
            _find_skewed_signatures(probe_sigs, target_sigs, max_pairs_per_name),
            "crowded-signatures",
            divisible=count_if("divisible"),
            final=count_if(~col("divisible")),
        )
        left, right = probe_sigs.select(
            *join_key, "probe", "edits"
        ), target_sigs.select(*join_key, "target")
        # Force a sort-merge join: Spark estimates the signatures' size from the input names and would broadcast them.
        pair_dfs.append(
            left.hint("merge").join(
                lookup_join(right, skewed, join_key, "left_anti"), join_key
            )
        )
        if metrics["final"]:
            # These names differ in no more characters than the allowed edits, so every pair is a match.
            indivisible = skewed.filter("NOT divisible")
            pair_dfs.append(
                tiled_join(
                    *(
                        lookup_join(side, indivisible, join_key, "left_semi")
                        for side in (left, right)
                    ),
                    join_key,
                )
            )
        if not metrics["divisible"]:
            return reduce(DataFrame.unionByName, pair_dfs).drop(*join_key)
        probe_sigs, target_sigs = (
            materialize(
                lookup_join(side, skewed.filter("divisible"), join_key, "left_semi"),
                "crowded-names",
            )
            for side in (probe_sigs, target_sigs)
        )


def join_similar_names(
    probes: DataFrame,
    targets: DataFrame,
    blocking_cols: Sequence[str],
    chars_per_edit: int,
    max_pairs_per_name: int = MAX_PAIRS_PER_NAME,
) -> DataFrame:
    """Fuzzy-join probes and targets on `name` within equal `blocking_cols`, adding the Levenshtein `distance`.

    A probe is allowed one edit per `chars_per_edit` characters, and two at most. The result has the
    columns of both sides, with the probe's name, and may contain duplicate pairs.
    """
    same_block = expr(
        " AND ".join(f"probe.{name} = target.{name}" for name in blocking_cols)
    )
    distance = levenshtein("probe.name", "target.name", MAX_EDITS)
    target_cols = (
        f"target.{name}"
        for name in targets.columns
        if name not in ("name", *blocking_cols)
    )
    return (
        generate_candidate_pairs(
            probes, targets, blocking_cols, chars_per_edit, max_pairs_per_name
        )
        .withColumn("distance", distance)
        .filter(same_block & col("distance").between(0, col("edits")))
        .select("probe.*", *target_cols, "distance")
    )
