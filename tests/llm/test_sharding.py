import re
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, lit

from marquee.llm import queries
from marquee.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    add_conflicting_columns,
)
from tests.support import get_physical_plan, values


def assert_shards_balanced(rows, num_shards, tolerance=0.001):
    """Assert that slots are contiguous and each shard boundary is within the allowed deviation of its target."""
    slots_by_shard = defaultdict(list)
    shard_sizes = Counter()
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
        shard_sizes[row.shard] += row.size
    assert set(slots_by_shard) <= set(range(num_shards))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    target_size = shard_sizes.total() / num_shards
    max_deviation = max(tolerance * target_size, max(row.size for row in rows) / 2) + 1
    for shard, cumulative_size in enumerate(
        accumulate(shard_sizes[shard] for shard in range(num_shards)), 1
    ):
        assert abs(cumulative_size - shard * target_size) <= max_deviation


def test_sample_data_is_balanced_across_all_shards(spark, sample_dir, sample_texts):
    rows = queries.document_shards(spark, sample_dir).collect()
    assert_shards_balanced(rows, 24)
    assert {(row.shard, row.law, row.grown_shard) for row in rows} == {
        (shard, "bytes", None) for shard in range(24)
    }
    expected = [
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()))
        for doc_id, text in sample_texts.items()
    ]
    assert sorted(row[:3] for row in rows) == sorted(expected)


def test_splits_hot_key_across_shards_and_keeps_small_groups_together(spark):
    texts = {
        doc_id: "hot" * 9 if doc_id % 3 == 0 else f"text {doc_id // 3}"
        for doc_id in range(6_000)
    }
    rows = assign_shards(documents(spark, texts), 7, part_bytes=2_000).collect()
    assert_shards_balanced(rows, 7)
    shard_counts = Counter(text for text, _ in {(row.text, row.shard) for row in rows})
    assert [text for text, num_shards in shard_counts.items() if num_shards > 1] == [
        "hot" * 9
    ]


def test_custom_key_orders_shards_and_slots_despite_skew(spark):
    ids = [
        None,
        -(2**63) + 1,
        *range(300),
        *(2**power for power in range(9, 63)),
        2**63 - 1,
    ]
    docs_df = documents(
        spark,
        [(doc_id, "x" * (index % 17)) for index, doc_id in enumerate(reversed(ids))],
    )
    rows = assign_shards(
        docs_df, 5, key=col("doc_id"), tolerance=0, part_bytes=300
    ).collect()
    assert_shards_balanced(rows, 5, tolerance=0)
    assert [
        row.doc_id for row in sorted(rows, key=lambda row: (row.shard, row.slot))
    ] == ids


def test_assigns_a_shard_to_every_edge_case_row(spark):
    edge_cases = [
        (1, None),
        (2, ""),
        (None, "é"),
        (3, "same"),
        (3, "same"),
        (4, "x" * 3_000_000),
    ]
    docs_df = add_conflicting_columns(documents(spark, edge_cases)).withColumn(
        "shard", lit("replaced")
    )
    rows = assign_shards(docs_df, 4).collect()
    assert_shards_balanced(rows, 4)
    assert sorted(row.size for row in rows) == [8, 8, 10, 12, 12, 3_000_008]
    assert_conflicting_columns_preserved(rows)
    assert assign_shards(documents(spark, []), 4).collect() == []
    with pytest.raises(ValueError):
        assign_shards(docs_df, 0)


def test_shuffles_once_without_python_udfs_and_writes_by_shard(spark, tmp_path):
    sharded_df = assign_shards(
        spark.range(200).selectExpr("id AS doc_id", "repeat('x', id) AS text"), 3
    )
    assert get_physical_plan(sharded_df).count("Exchange") == 1 and not re.search(
        "Python|Arrow", get_physical_plan(sharded_df)
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    assert values(
        spark.read.parquet(str(tmp_path / "shards")), *sharded_df.columns
    ) == values(sharded_df)
