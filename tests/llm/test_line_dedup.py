import random
import re
from itertools import product

import pytest
from pyspark.sql.functions import col

from marquee.llm import line_dedup, queries
from marquee.llm.line_dedup import (
    characters,
    drop_duplicate_lines,
    is_within_edit_distance,
    words,
)
from tests.llm import brute_force
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    replace_random_words,
    add_conflicting_columns,
)
from tests.support import edit_distance, get_physical_plan, values


@pytest.mark.parametrize(
    ("edits", "tokenize"), [(0, words), (1, words), (2, words), (1, characters)]
)
def test_line_dedup_matches_brute_force(spark, edits, tokenize):
    rng = random.Random(edits)
    separator = " " if tokenize is words else ""

    def generate_line():
        return separator.join(rng.choices("ab😀", k=rng.randint(0, 9)))

    texts = {
        doc_id: "\n".join(generate_line() for _ in range(6)) for doc_id in range(60)
    }
    expected = brute_force.remove_near_duplicate_lines(
        texts, edits, 5, str.split if tokenize is words else list
    )
    result_df = drop_duplicate_lines(
        documents(spark, texts), max_edits=edits, min_tokens=5, tokenize=tokenize
    )
    assert dict(values(result_df, "doc_id", "text")) == expected


@pytest.mark.parametrize("edits", [1, 2, 3])
def test_edit_distance_check_matches_reference(spark, edits):
    arrays = [
        list(letters) for length in range(6) for letters in product("ab", repeat=length)
    ]
    cases = [
        (left, right, edit_distance(left, right) <= edits)
        for left, right in product(arrays, arrays)
    ]
    pairs_df = spark.createDataFrame(
        cases, "one array<string>, other array<string>, near boolean"
    )
    assert (
        pairs_df.where(
            is_within_edit_distance(col("one"), col("other"), edits) != col("near")
        ).collect()
        == []
    )


def test_handles_edge_cases_and_hot_keys(spark):
    long_line = generate_text(1, 30_000)
    repetitive_line = "again " * 3_000
    edge_cases = [
        (None, "first"),
        (1, None),
        (2, ""),
        (3, "first\n\n \nsecond  line\r\n\tsecond line\n"),
        (4, "twice"),
        (4, "twice"),
        (5, f"{long_line}\n{repetitive_line}"),
        (6, f"{replace_random_words(long_line, 1, 1)}\n{repetitive_line}again"),
    ]
    hot_key_rows = [
        (100 + i, f"posted by user{i} in the forum of this site") for i in range(2_000)
    ]
    rows = drop_duplicate_lines(
        add_conflicting_columns(documents(spark, edge_cases + hot_key_rows))
    ).collect()
    assert_conflicting_columns_preserved(rows)
    results_by_id = {row.doc_id: (row.text, row.n_lines, row.n_removed) for row in rows}
    assert len(rows) == len(edge_cases + hot_key_rows)
    assert [results_by_id[doc_id] for doc_id in (None, 1, 2, 3, 4, 5, 6)] == [
        ("first", 1, 0),
        (None, 0, 0),
        ("", 0, 0),
        ("\n \nsecond  line\r\n", 6, 2),
        ("twice", 1, 0),
        (edge_cases[6][1], 2, 0),
        ("", 2, 2),
    ]
    assert [doc_id for doc_id, _ in hot_key_rows if results_by_id[doc_id][0]] == [100]


def test_empty_input_stays_empty_and_plans_avoid_python_udfs_and_cross_joins(
    spark, monkeypatch
):
    plans = []
    original_materialize = line_dedup.materialize
    monkeypatch.setattr(
        line_dedup,
        "materialize",
        lambda df, name: plans.append(get_physical_plan(df))
        or original_materialize(df, name),
    )
    result_df = drop_duplicate_lines(
        spark.range(0).selectExpr("id AS doc_id", "string(id) AS text")
    )
    assert result_df.collect() == []
    assert plans and not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop",
        "".join(plans) + get_physical_plan(result_df),
    )


def test_deduplicated_sample_has_no_duplicate_lines(spark, sample_dir, sample_texts):
    rows = queries.deduplicated_lines(spark, sample_dir).collect()
    output_lines = [
        line for row in rows for line in row.text.split("\n") if line.strip()
    ]
    distinct_input_lines = {
        line for text in sample_texts.values() for line in text.split("\n")
    }
    assert sorted(row.doc_id for row in rows) == sorted(sample_texts)
    assert (
        len(output_lines)
        == len(set(output_lines))
        == sum(row.n_lines - row.n_removed for row in rows)
    )
    assert set(output_lines) <= distinct_input_lines and len(output_lines) > 0.95 * len(
        distinct_input_lines
    )
