import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marquee.llm import queries, sql
from marquee.llm.decontamination import drop_contaminated, find_contamination
from marquee.llm.suffix_array import ITEM_END, find_maximal_matches, build_suffix_array
from tests.llm import brute_force
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import assert_matches_sql

SYMBOL_LISTS = st.lists(st.integers(0, 2), min_size=1, max_size=40)


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id bigint, text string").coalesce(1)


@settings(database=None, deadline=None, derandomize=True)
@given(SYMBOL_LISTS)
def test_suffix_array_is_sorted(symbols):
    assert list(build_suffix_array(np.array(symbols))) == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )


@settings(database=None, deadline=None, derandomize=True, max_examples=300)
@given(SYMBOL_LISTS, SYMBOL_LISTS, st.integers(1, 4))
def test_finds_all_maximal_matches(training, item, min_length):
    train_symbols = [*training, 9]
    test_symbols = [*item, ITEM_END]
    expected = []
    for test_start in range(len(item)):
        for train_start in range(len(training)):
            length = next(
                i
                for i in range(len(test_symbols))
                if test_symbols[test_start + i] != train_symbols[train_start + i]
            )
            if (
                length >= min_length
                and test_symbols[test_start - 1] != train_symbols[train_start - 1]
            ):
                expected.append((test_start, train_start, length))
    assert (
        sorted(
            zip(
                *find_maximal_matches(
                    np.array(train_symbols),
                    np.array(test_symbols),
                    np.full(len(test_symbols), min_length),
                )
            )
        )
        == expected
    )


def test_sample_matches_reference_sql(spark, sample_dir):
    result_df = queries.contaminated_documents(spark, sample_dir)
    assert_matches_sql(
        result_df.drop("longest_match"), sql.CONTAMINATED_DOCUMENTS, sample_dir
    )


@pytest.mark.parametrize(
    "block_words", [40, 10_000], ids=["several blocks", "one block"]
)
def test_overlapping_and_short_items_match_brute_force(spark, block_words):
    rng = random.Random(1)

    def generate_random_text(length):
        return "".join(rng.choice(["a ", "B, ", "é-", "É\n"]) for _ in range(length))

    texts = {doc_id: generate_random_text(rng.randint(0, 60)) for doc_id in range(80)}
    items = [
        (item_id % 9, generate_random_text(length))
        for item_id, length in enumerate([0, 3, 4, 5, 6, 9, 14, 20, 25, 30])
    ]
    result_df = find_contamination(
        documents(spark, texts),
        benchmark(spark, items),
        window=5,
        block_words=block_words,
    )
    actual = {
        row.doc_id: (row.n_words, row.n_hit, {match.item_id for match in row.matches})
        for row in result_df.collect()
    }
    assert actual == brute_force.measure_contamination(texts, items, 5)


def test_reports_match_offsets_and_full_length(spark):
    item = generate_text(1, 3_000).split()
    texts = {
        1: f"{generate_text(2, 400_000)} {' '.join(item[7:]).upper()}",
        2: " ".join(item[:9]),
        3: " ".join(item[9:18]),
    }
    rows = sorted(
        find_contamination(
            documents(spark, texts), benchmark(spark, [(5, " ".join(item))])
        ).collect()
    )
    assert [(row.longest_match, list(map(tuple, row.matches))) for row in rows] == [
        (2_993, [(400_000, 2_993, 5, 7)]),
        (0, []),
        (0, []),
    ]


def test_drops_only_contaminated_rows_in_edge_cases(spark):
    edge_cases = [
        (None, "a leak"),
        (None, "clean"),
        (1, None),
        (2, ""),
        (3, "same"),
        (3, "same"),
        (3, "Leak!"),
    ]
    docs_df = add_conflicting_columns(documents(spark, edge_cases))
    rows = drop_contaminated(
        docs_df, benchmark(spark, [(None, "leak"), (1, None), (2, "?")])
    ).collect()
    assert sorted(str(row.text) for row in rows) == [
        "",
        "None",
        "clean",
        "same",
        "same",
    ]
    assert_conflicting_columns_preserved(rows)
    assert drop_contaminated(docs_df, benchmark(spark, [])).count() == len(edge_cases)
    assert (
        find_contamination(
            documents(spark, []), benchmark(spark, [(1, "leak")])
        ).collect()
        == []
    )
