import pytest
from pyspark.sql.functions import xxhash64

from marquee.llm.sampling import sample_by_hash, is_sample_candidate


@pytest.mark.parametrize("total", [0, 60, 500_000])
def test_sample_matches_top_n_by_hash_with_bounded_candidates(spark, total):
    df = spark.range(total, numPartitions=4)
    assert sample_by_hash(df, ["id"], 100, total).collect() == df.orderBy(
        xxhash64("id")
    ).take(100)
    assert df.filter(is_sample_candidate(xxhash64("id"), 100, total)).count() < 300
