import random
from itertools import permutations

from marquee.llm.crowds import hopeful_members
from tests.llm import brute_force
from tests.llm.corpus import generate_text
from tests.support import values


def test_prunes_only_members_without_cross_group_edges(spark):
    rng = random.Random(0)
    template = generate_text(1, 44)
    texts = [
        f"{template} {generate_text(seed, rng.randint(4, 9))}" for seed in range(10, 70)
    ]
    texts += [
        f"{template} {generate_text(2, 30)} {suffix}" for suffix in ("one", "two")
    ]
    groups = [*range(60), 60, 60]
    shingles = [brute_force.build_shingles(text, 5) for text in texts]
    rows = [
        (1, node, groups[node], len(shingles[node]), text)
        for node, text in enumerate(texts)
    ]
    members_df = spark.createDataFrame(
        rows, "bucket bigint, node bigint, group bigint, size bigint, text string"
    )
    candidates_df = hopeful_members(
        members_df.select("bucket", "node", "group"), members_df, 0.8, 5
    )

    linked_nodes = {
        left
        for left, right in permutations(range(len(texts)), 2)
        if groups[left] != groups[right]
        and 5 * len(shingles[left] & shingles[right])
        >= 4 * len(shingles[left] | shingles[right])
    }
    allowed_candidates = {
        node for node, shingle_set in enumerate(shingles) if len(shingle_set) <= 47
    }
    assert (
        linked_nodes
        and linked_nodes <= set(values(candidates_df, "node")) <= allowed_candidates
    )
    assert set(values(candidates_df, "centre")) == {
        (4, min(range(len(texts)), key=lambda node: len(shingles[node])))
    }
