"""Tests comparing the distributed operators with brute-force reference implementations."""

import random
import re
import statistics
from itertools import product
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, spark_partition_id

from marquee.operators import ranking
from marquee.operators.components import connected_components
from marquee.operators.edit_join import generate_candidate_pairs, join_similar_names
from marquee.operators.joins import lookup_join, tiled_join
from marquee.operators.latest import latest_per_key
from marquee.operators.neighbours import nearest_neighbours
from marquee.operators.tag_system import solve_tag_system
from marquee.scratch import materialize
from tests.support import edit_distance, get_physical_plan, values


def table(spark, **columns):
    return spark.createDataFrame(
        pa.table({name: list(column) for name, column in columns.items()})
    )


def test_lookup_join_does_not_match_null_keys(spark):
    df = table(spark, key=[1, 2, None])
    lookup_df = table(spark, key=[1, None], name=["one", "none"])
    assert values(lookup_join(df, lookup_df, ["key"])) == [
        (None, None),
        (1, "one"),
        (2, None),
    ]
    assert values(lookup_join(df, lookup_df, ["key"], "left_anti"), "key") == [None, 2]


def test_lookup_join_uses_skew_join_when_lookup_is_deduplicated_in_same_plan(
    spark, configure
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    ids_df = spark.range(0, 90_000, numPartitions=8)
    skewed_df = ids_df.selectExpr("if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS x")
    latest_df = latest_per_key(
        spark.range(1_000).selectExpr("id div 2 AS key", "id AS age"), ["key"], ["age"]
    )
    result_df = lookup_join(skewed_df, latest_df, ["key"]).agg(
        F.count("*"), F.max("x"), F.max("age")
    )
    assert result_df.collect()[0][0] == 90_000
    assert "SortMergeJoin(skew=true)" in get_physical_plan(result_df)


def test_ranks_and_medians_are_exact_when_a_third_of_rows_tie(spark):
    rng = random.Random(1)
    numbers = [
        rng.choice([7.5, rng.gauss(0, 9), float(rng.randint(-3, 3))])
        for _ in range(3_000)
    ]
    numbers += [0.0, -0.0, 1e300, -1e300, 4.0]
    groups = [rng.choice("aab") for _ in numbers[:-1]] + ["single"]
    df = table(
        spark, id=range(len(numbers) + 1), group=[*groups, "a"], value=[*numbers, None]
    )
    values_by_group = {
        name: [v for v, g in zip(numbers, groups) if g == name]
        for name in sorted(set(groups))
    }

    ranked_df = ranking.rank_within(df, ["group"], "value")
    expected = [
        (
            index,
            1 + sum(other > value for other in values_by_group[group]),
            len(values_by_group[group]),
        )
        for index, (value, group) in enumerate(zip(numbers, groups))
    ]
    assert values(ranked_df, "id", "rank", "group_size") == expected
    medians_df = ranked_df.groupBy("group").agg(
        ranking.median_of_ranked("value").alias("median")
    )
    assert values(medians_df) == [
        (name, statistics.median(group_values))
        for name, group_values in values_by_group.items()
    ]

    bucket_sizes_df = (
        ranking._with_range_buckets(df.dropna(), "value")
        .groupBy("_band", "_slice")
        .count()
    )
    assert max(values(bucket_sizes_df, "count")) < len(numbers) / 15


def test_connected_components_on_long_chain_star_and_cycle(spark):
    chain = random.Random(2).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 700)),
        (900, 901),
        (901, 902),
    ]
    edges += [(902, 900), (901, 900), (950, 950)]
    src_ids, dst_ids = zip(*edges)
    expected = [(n, 0) for n in range(1, 200)] + [(n, 500) for n in range(501, 700)]
    expected += [(901, 900), (902, 900), (999, 500)]
    assert (
        values(connected_components(table(spark, a=src_ids, b=dst_ids), "a", "b"))
        == expected
    )


@pytest.mark.parametrize(("chars_per_edit", "max_pairs"), [(5, 40), (2, 40), (2, 1)])
def test_edit_distance_join_matches_brute_force(spark, chars_per_edit, max_pairs):
    rng = random.Random(3)

    def apply_random_edits(name):
        for _ in range(rng.randint(0, 3)):
            pos = rng.randint(0, len(name))
            name = (
                name[:pos]
                + rng.choice(["", "a", "😀"])
                + name[pos + rng.randint(0, 1) :]
            )
        return name or "a"

    probes = {
        "".join(rng.choices("ab é😀", k=length))
        for length in [*range(1, 18), 60]
        for _ in range(4)
    }
    targets = {apply_random_edits(name) for name in probes for _ in range(12)}
    candidates = (
        (p, t) for p, t in product(probes, targets) if abs(len(p) - len(t)) <= 2
    )
    distances = ((p, t, edit_distance(p, t)) for p, t in candidates)
    expected = sorted(
        pair for pair in distances if pair[2] <= min(2, len(pair[0]) // chars_per_edit)
    )

    left_df = table(spark, name=probes).withColumn("block", lit(1))
    right_df = table(spark, name=targets, target=targets).withColumn(
        "block", explode(lit([1, 2]))
    )
    matches_df = join_similar_names(
        left_df, right_df, ["block"], chars_per_edit, max_pairs
    ).distinct()
    assert values(matches_df, "name", "target", "distance") == expected


def test_long_common_prefix_does_not_generate_quadratic_candidate_pairs(spark):
    def make_prefixed_names(count, seed):
        rng = random.Random(seed)
        suffixes = ("".join(rng.choices(ascii_lowercase, k=10)) for _ in range(count))
        return table(
            spark, name=(f"untitled horror project {suffix}" for suffix in suffixes)
        )

    def count_candidates(count):
        left_df = make_prefixed_names(count, "left")
        right_df = make_prefixed_names(count, "right").union(
            make_prefixed_names(count // 10, "left")
        )
        return generate_candidate_pairs(
            *(df.withColumn("block", lit(1)) for df in (left_df, right_df)),
            ["block"],
            5,
        ).count()

    small_count = count_candidates(500)
    large_count = count_candidates(2_000)
    assert 200 <= large_count <= 6 * small_count and large_count < 5 * 2_000


def test_signatures_are_not_broadcast_even_for_small_materialized_input(spark):
    sequels_df = table(spark, name=(f"saga{letter}" for letter in ascii_lowercase))
    names_df = materialize(sequels_df.withColumn("block", lit(1)), "names")
    pairs_df = generate_candidate_pairs(
        names_df, names_df, ["block"], 5, max_pairs_per_name=2
    )
    assert set(
        re.findall(r"(\w+Join) \[signature#.*, Inner", get_physical_plan(pairs_df))
    ) == {"SortMergeJoin"}
    assert pairs_df.distinct().count() == 26 * 26


def test_tiled_join_matches_inner_join_and_spreads_skewed_key_across_partitions(spark):
    left_df = table(spark, key=[1] * 60 + [2, 2, 3, None], one=[*range(60), 7, 7, 8, 9])
    right_df = table(spark, key=[1] * 45 + [2, 4, None], other=range(48))
    joined_df = tiled_join(left_df, right_df, ["key"], tile_rows=10)
    assert values(joined_df) == values(left_df.join(right_df, "key"))
    assert (
        max(values(joined_df.groupBy(spark_partition_id()).count(), "count"))
        < 60 * 45 / 2
    )


def points(spark, vectors):
    return table(spark, id=range(len(vectors)), vector=vectors.tolist())


@pytest.mark.parametrize("count", [1, 2, 40])
def test_nearest_neighbours_match_brute_force_on_small_inputs(spark, count):
    vectors = np.random.default_rng(4).normal(size=(count, 3))
    nearest_ids = np.linalg.norm(vectors[:, None] - vectors, axis=2).argsort(axis=1)[
        :, 1:6
    ]
    expected = [
        (i, rank, j) for i in range(count) for rank, j in enumerate(nearest_ids[i], 1)
    ]
    assert (
        values(nearest_neighbours(points(spark, vectors), 5), "id", "rank", "neighbour")
        == expected
    )


@pytest.mark.parametrize("decimals", [0, 9], ids=["on a grid", "scattered"])
def test_nearest_neighbours_are_exact_across_cells_with_many_duplicate_points(
    spark, decimals
):
    vectors = np.random.default_rng(5).normal(size=(12_000, 7)).round(decimals)
    vectors[::3], vectors[1] = vectors[0], 1e6
    result = (
        nearest_neighbours(points(spark, vectors), 5).orderBy("id", "rank").toArrow()
    )
    neighbours, distances = (
        result[name].to_numpy().reshape(-1, 5) for name in ("neighbour", "distance")
    )
    assert len(neighbours) == len(vectors)
    for i, vector in enumerate(vectors[:1_500]):
        all_distances = np.linalg.norm(vectors - vector, axis=1)
        expected_ids = [j for j in all_distances.argsort(kind="stable")[:6] if j != i][
            :5
        ]
        assert list(neighbours[i]) == expected_ids
        assert np.allclose(distances[i], all_distances[expected_ids])


def test_solve_tag_system_matches_direct_solver(spark):
    tags = "abcd"
    tag_sets = ["ab", "ba", "b", "abc", ""]
    weights = [1.0, 2.0, -0.5, 1.5, 9.0]
    diagonal = [2.0, 3.0, 1.0, 4.0]
    target = [1.0, -2.0, 0.0, 8.0]
    incidence = np.array(
        [[tag in tag_set for tag in tags] for tag_set in tag_sets], float
    )
    expected = np.linalg.solve(
        np.diag(diagonal) + incidence.T @ np.diag(weights) @ incidence, target
    )

    items_df = table(spark, tags=map(list, tag_sets), weight=weights)
    terms_df = table(spark, tag=tags, diagonal=diagonal, target=target)
    solution_df = solve_tag_system(items_df, terms_df)
    assert [value for _, value in values(solution_df)] == pytest.approx(
        expected, rel=1e-10
    )
