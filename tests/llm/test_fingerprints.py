import pytest
from pyspark.sql.functions import lit

from marquee.llm.fingerprints import NUM_SAMPLES, fingerprint, estimate_similarity
from tests.llm import brute_force
from tests.llm.corpus import documents, generate_text, replace_random_words
from tests.support import values


def test_estimated_similarity_approximates_weighted_jaccard(spark):
    text = generate_text(1, 300)
    pairs = [
        ("a " * 10, "a " * 30),
        ("a a a b", "a b b b"),
        ("a " * 1_000 + "b", "a b"),
        ("a b", "a c"),
        (text, f"{text} {text}"),
        (text, replace_random_words(text, 30, 1)),
        (text, generate_text(2, 300)),
    ]
    pairs_df = spark.createDataFrame(pairs, "one string, other string").coalesce(1)
    pairs_df = pairs_df.withColumns(
        {"first": fingerprint("one", 4_096), "second": fingerprint("other", 4_096)}
    )
    for left, right, similarity in pairs_df.select(
        "one", "other", estimate_similarity("first", "second")
    ).collect():
        assert similarity == pytest.approx(
            brute_force.weighted_jaccard(left, right), abs=0.025
        )


def test_fingerprint_covers_full_text_and_is_independent_of_other_rows(spark):
    prefix = generate_text(1, 100_000)
    texts = {1: None, 2: "", 3: " ...", 4: "One two, two", 5: "two one two"}
    texts |= {6: prefix, 7: f"{prefix} {generate_text(2, 100_000)}"}
    batched = dict(
        values(
            documents(spark, texts).select("doc_id", fingerprint("text").alias("print"))
        )
    )
    isolated = values(
        documents(spark, [(None, texts[4])] * 2).select(
            fingerprint("text").alias("print")
        ),
        "print",
    )
    assert batched[1] == batched[2] == batched[3] == bytes(2 * NUM_SAMPLES)
    assert isolated == [batched[4], batched[5]] and batched[6] != batched[7]


def test_handles_null_fingerprints_and_empty_input(spark):
    valid_fp = lit(bytes(8))
    null_fp = lit(None).cast("binary")
    similarity_df = spark.range(1).select(
        estimate_similarity(valid_fp, valid_fp),
        estimate_similarity(valid_fp, null_fp),
        estimate_similarity(null_fp, valid_fp),
    )
    assert tuple(similarity_df.first()) == (1.0, None, None)
    assert documents(spark, []).select(fingerprint("text")).collect() == []
