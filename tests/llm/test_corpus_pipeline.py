import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from marquee.scratch import materialize
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    replace_random_words,
    add_conflicting_columns,
)


def paragraph(seed):
    return " ".join(
        f"{generate_text(100 * seed + i, 9).capitalize()}, and so it was."
        for i in range(15)
    )


@pytest.fixture
def planted(spark, sample_dir):
    """Clean documents plus, for each filter stage, documents that only that stage should drop."""
    benchmark_text = pq.read_table(f"{sample_dir}/benchmark.parquet")["text"][0].as_py()
    rows = [
        (None, paragraph(9)),
        (1, f"{paragraph(1)}\n{paragraph(2)}"),
        (2, f"{paragraph(3)}\n{paragraph(2)}"),
        (3, paragraph(4)),
        (3, paragraph(4)),
        (4, "\n".join(map(paragraph, range(10, 400)))),
        (10, None),
        (11, ""),
        (12, "!! ".join(generate_text(5, 80).upper().split())),
        (20, f"{paragraph(1)}\n{paragraph(2)}"),
        (30, replace_random_words(paragraph(4), 2, 1)),
        (40, f"{paragraph(6)} {benchmark_text}"),
    ]
    docs_df = documents(spark, rows).withColumns(
        {"n_chars": length("text").cast("bigint"), "n_lines": lit("own")}
    )
    return add_conflicting_columns(docs_df)


def test_each_stage_drops_only_its_target_documents(spark, sample_dir, planted):
    docs_df, remaining_ids = planted, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, sample_dir), name)
        rows = docs_df.collect()
        assert docs_df.dtypes == planted.dtypes and all(
            row.n_chars == len(row.text) for row in rows
        )
        assert_conflicting_columns_preserved(rows)
        remaining_ids.append(sorted(row.doc_id or 0 for row in rows))
    assert remaining_ids == [
        [0, 1, 2, 3, 3, 4, 20, 30, 40],
        [0, 1, 2, 3, 3, 4, 30, 40],
        [0, 1, 2, 3, 4, 40],
        [0, 1, 2, 3, 4],
    ]
    assert [row.text for row in rows if row.doc_id == 2] == [paragraph(3)]
    encoded = corpus_pipeline.encode(spark, docs_df, sample_dir).collect()
    assert len(encoded) == 5 and all(
        row.n_tokens == len(row.token_ids) > 0 for row in encoded
    )


def test_pipeline_handles_empty_tables(spark, sample_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        pq.write_table(
            pq.read_table(f"{sample_dir}/{name}.parquet")[:0],
            tmp_path / f"{name}.parquet",
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
