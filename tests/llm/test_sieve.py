import pytest

from marquee.llm import sieve
from tests.support import values


@pytest.mark.parametrize(
    "words", [1, sieve.BITMAP_WORDS], ids=["a full bitmap", "a sparse bitmap"]
)
def test_bitmap_size_does_not_affect_result(spark, monkeypatch, words):
    monkeypatch.setattr(sieve, "BITMAP_WORDS", words)
    df = spark.range(3_000).selectExpr("id", "if(id < 1000, id div 2, id) AS key")
    assert values(sieve.filter_to_duplicate_keys(df, "key"), "id") == list(range(1_000))
