from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from marquee.llm import hyperminhash, near_duplicates, queries
from marquee.llm.near_duplicates import drop_near_duplicates, find_near_duplicate_groups
from tests.llm import brute_force
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    replace_random_words,
    add_conflicting_columns,
)
from tests.support import get_physical_plan, values


def sketches(rng, num_shared, num_unique):
    shared, left_only, right_only = (
        rng.integers(2**64, size=size, dtype=np.uint64)
        for size in (num_shared, num_unique, num_unique)
    )
    return np.stack(
        [
            hyperminhash.sketch(np.sort(np.append(shared, hashes)))
            for hashes in (left_only, right_only)
        ]
    )


@pytest.fixture
def tiles(monkeypatch):
    """Record the number of rows assigned to tiles in each `_tile_merges` call."""
    row_counts = []
    original_tile_merges = near_duplicates._tile_merges

    def spy_tile_merges(df, *args):
        row_counts.append(df.count())
        return original_tile_merges(df, *args)

    monkeypatch.setattr(near_duplicates, "_tile_merges", spy_tile_merges)
    return row_counts


@pytest.mark.parametrize("unit", [1, 10, 2_000])
def test_pairs_at_threshold_share_lsh_band_and_pass_jaccard_filter(unit):
    rng = np.random.default_rng(unit)
    banding = hyperminhash.choose_banding(0.8)
    estimates = []
    for _ in range(150):
        registers = sketches(rng, 8 * unit, unit)
        band_keys = hyperminhash.compute_band_keys(registers, banding)
        estimate = hyperminhash.estimate_jaccard(
            registers[0], 9 * unit, registers[1:], np.array([9 * unit])
        )
        assert (
            band_keys[0] == band_keys[1]
        ).any() and hyperminhash.may_reach_threshold(0.8, *estimate).all()
        estimates.append(estimate[0])
    assert np.mean(estimates) == pytest.approx(0.8, abs=0.01)


def test_collision_estimate_matches_observed_collisions_for_disjoint_sets():
    rng = np.random.default_rng(0)
    registers = np.concatenate([sketches(rng, 0, 3_000) for _ in range(200)])
    observed = np.mean(
        [(left == right).sum() for left, right in combinations(registers, 2)]
    )
    assert hyperminhash.estimate_random_collisions(3_000, np.array([3_000]))[
        0
    ] == pytest.approx(observed, rel=0.1)


def test_sample_groups_match_brute_force(spark, sample_dir, sample_texts):
    result_df = queries.near_duplicate_documents(spark, sample_dir)
    assert values(result_df) == brute_force.near_duplicate_groups(sample_texts, 2)


def test_large_sparse_group_spanning_many_tiles_matches_brute_force(spark):
    base_text = generate_text(1, 150)
    chain_words = generate_text(2, 400).split()
    texts = [replace_random_words(base_text, seed % 7, seed) for seed in range(140)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 9)]
    texts += [
        f"{generate_text(3, 90)} {generate_text(seed, 30)}" for seed in range(10, 50)
    ]
    texts += [
        "a b c d e f g h",
        "A b\tc d e f g h i",
        "two words",
        "Two\nwords",
        "two",
        " \n",
        "",
        "",
        None,
    ]
    texts_by_id = {(index * 37) % 251: text for index, text in enumerate(texts)}
    result_df = find_near_duplicate_groups(
        documents(spark, texts_by_id), block_weight=8_000
    )
    assert values(result_df) == brute_force.near_duplicate_groups(texts_by_id, 5)


def test_large_dense_group_merges_via_leaders_without_tiling(spark, tiles):
    base_text = generate_text(1, 200)
    result_df = find_near_duplicate_groups(
        documents(
            spark,
            {seed: replace_random_words(base_text, 1, seed) for seed in range(1_500)},
        )
    )
    assert values(result_df, "component_id") == [0] * 1_500 and tiles == [0]


def test_templated_pages_and_edited_copies_match_brute_force_with_few_tiled_rows(
    spark, tiles
):
    template = generate_text(1, 100)
    original = generate_text(2, 200)
    pages = [f"{template} {generate_text(seed, 18)}" for seed in range(10, 410)]
    texts = [*pages, *(f"{page} again" for page in pages[:10])]
    texts += [
        *(replace_random_words(original, 4, seed) for seed in range(400)),
        original,
    ]
    texts_by_id = dict(enumerate(texts))
    result_df = find_near_duplicate_groups(
        documents(spark, texts_by_id), block_weight=4_000
    )
    assert values(result_df) == brute_force.near_duplicate_groups(texts_by_id, 5)
    assert tiles[0] < len(texts)


def test_hot_bucket_tiles_are_small_and_skip_pairs_within_dominant_group(spark):
    members_df = spark.range(3_000).selectExpr(
        "1L AS bucket", "0 AS band", "id AS node", "1L AS weight"
    )
    grouped_df = members_df.selectExpr("*", "if(node < 20, node, 20) AS group")
    mixed_buckets_df = near_duplicates._find_mixed_buckets(grouped_df, 100)
    tile_keys = values(
        near_duplicates._build_cross_group_tiles(grouped_df, mixed_buckets_df),
        "first",
        "second",
    )
    assert len(tile_keys) == 2_980 + 20 * 31 and max(Counter(tile_keys).values()) < 170


def test_keeps_one_row_per_group_in_edge_cases(spark, configure):
    text = generate_text(1, 60)
    long_text = generate_text(2, 200_000)
    edge_cases = [
        (None, text),
        (1, text),
        (2, None),
        (3, ""),
        (4, "own"),
        (4, "own"),
        (4, "other"),
    ]
    edge_cases += [(5, long_text), (6, replace_random_words(long_text, 500, 1))]
    deduplicated_df = drop_near_duplicates(
        add_conflicting_columns(documents(spark, edge_cases))
    )
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan_above_scan = get_physical_plan(deduplicated_df).partition("Scan")[0]
    assert plan_above_scan.count("Exchange") == 1
    rows = deduplicated_df.collect()
    assert_conflicting_columns_preserved(rows)
    assert Counter(row.doc_id for row in rows) == {None: 1, 2: 1, 3: 1, 4: 2, 5: 1}


def test_rejects_threshold_too_low_for_sketches(spark):
    with pytest.raises(ValueError):
        find_near_duplicate_groups(documents(spark, []), threshold=0.01)
