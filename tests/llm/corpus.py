"""Helpers for building small synthetic corpora."""

import random

# Column names that collide with the operators' intermediate columns.
CONFLICTING_COLUMNS = (
    "row",
    "doc",
    "key",
    "tie",
    "part",
    "place",
    "lines",
    "kept",
    "firsts",
    "node",
    "group",
    "count",
    "a.b",
)


def documents(spark, rows):
    """Create a multi-partition DataFrame of `doc_id` and `text` from a dict or from pairs."""
    pairs = list(rows.items() if isinstance(rows, dict) else rows)
    return spark.createDataFrame(pairs, "doc_id bigint, text string").coalesce(3)


def add_conflicting_columns(docs_df):
    return docs_df.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def assert_conflicting_columns_preserved(rows):
    assert {tuple(row[name] for name in CONFLICTING_COLUMNS) for row in rows} == {
        CONFLICTING_COLUMNS
    }


def generate_text(seed, num_words):
    """Generate a text of random words. Texts from different seeds have almost no overlap."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("aeioulmnrst", k=rng.randint(3, 8)))
        for _ in range(num_words)
    )


def replace_random_words(text, num_edits, seed):
    """Return `text` with `num_edits` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)
