import zlib
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import expr

from marquee.llm import line_crf, queries
from marquee.llm import quality as quality_module
from marquee.llm.quality import drop_low_quality, fit_quality_model, quality
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    add_conflicting_columns,
)
from tests.support import values

LABELS_SCHEMA = "doc_id bigint, quality int"
HIGH_QUALITY_TEXT = "The harbour lay quiet in the early light, and the boats came in one by one to the old stone pier."
LOW_QUALITY_TEXT = "BUY!! NOW!! $$$ CLICK!! HERE!! ### FREE!! WIN!! PRIZE!! *** CHEAP!! DEAL!! &&& BEST!! OFFER!! %%%"


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return queries.train_quality_model(spark, sample_dir)


def test_marginals_and_gradient_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    lengths = np.array([4, 0, 1, 3])
    levels = rng.integers(line_crf.NUM_LEVELS, size=(8, line_crf.NUM_FEATURES))
    labels = rng.integers(2, size=8)
    weights = {
        "features": rng.normal(
            0, 0.2, (3, line_crf.NUM_FEATURES * line_crf.NUM_LEVELS)
        ),
        "bonus": np.array([0.7]),
    }
    label_sequences = np.array(list(product((0, 1), repeat=8)))
    same_label_pairs = (label_sequences[:, :-1] == label_sequences[:, 1:])[
        :, [0, 1, 2, 5, 6]
    ].sum(axis=1)

    def compute_probabilities(weights):
        potentials = np.exp(
            label_sequences @ line_crf.compute_emission_scores(weights, levels, lengths)
            + weights["bonus"] * same_label_pairs
        )
        return potentials / potentials.sum()

    assert line_crf.compute_marginals(weights, levels, lengths) == pytest.approx(
        compute_probabilities(weights) @ label_sequences
    )
    is_observed = (label_sequences == labels).all(axis=1)
    for name, gradient in line_crf.compute_gradient(
        weights, levels, labels, lengths
    ).items():
        perturbation = rng.normal(0, 1e-6, gradient.shape)
        log_likelihood_delta = np.log(
            compute_probabilities({**weights, name: weights[name] + perturbation})
            / compute_probabilities(weights)
        )[is_observed]
        assert (gradient * perturbation).sum() == pytest.approx(
            -log_likelihood_delta[0] / 8, rel=1e-3
        )


def test_held_out_documents_are_classified_accurately(spark, sample_dir):
    result_df = queries.document_quality(spark, sample_dir)
    rows = result_df.join(
        queries.read_table(spark, sample_dir, "labels"), "doc_id", "left"
    ).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in rows
                    if row.held_out and row.quality == label
                ]
            )
            >= 0.9
        )


def test_held_out_labels_do_not_leak_into_training(spark, sample_dir, model, tmp_path):
    flipped_label = expr("if(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality)")
    labels_df = queries.read_table(spark, sample_dir, "labels").withColumn(
        "quality", flipped_label
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    queries.read_table(spark, sample_dir, "documents").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert np.array_equal(
        queries.train_quality_model(spark, str(tmp_path))["features"], model["features"]
    )


def test_document_score_is_length_weighted_mean_of_line_scores(spark, model):
    lines = [
        f"{HIGH_QUALITY_TEXT} It was {word}." for word in ("dawn", "cold", "calm")
    ] + [f"{LOW_QUALITY_TEXT} {tag}!!" for tag in "ABC"]
    score, line_scores = (
        documents(spark, {1: "\n\n".join(lines)})
        .select(quality("text", model))
        .first()[0]
    )
    assert [line_score > 0.5 for line_score in line_scores] == [True] * 3 + [False] * 3
    assert score == pytest.approx(
        np.average(line_scores, weights=list(map(len, lines)))
    )


def test_edge_case_rows_are_scored_on_full_text(spark, model):
    edge_cases = [
        (None, HIGH_QUALITY_TEXT),
        (1, HIGH_QUALITY_TEXT),
        (1, HIGH_QUALITY_TEXT),
        (2, None),
        (3, ""),
        (4, " \n"),
        (5, "\n".join([HIGH_QUALITY_TEXT] + [LOW_QUALITY_TEXT] * 20_000)),
    ]
    rows = drop_low_quality(
        add_conflicting_columns(documents(spark, edge_cases)), model
    ).collect()
    assert [row.doc_id for row in rows] == [None, 1, 1]
    assert_conflicting_columns_preserved(rows)
    assert (
        values(
            documents(spark, edge_cases[3:6]).select(
                quality("text", model).score.alias("score")
            ),
            "score",
        )
        == [0.0] * 3
    )
    assert drop_low_quality(documents(spark, []), model).collect() == []


def test_invalid_labels_do_not_affect_training(spark):
    docs_df = documents(
        spark,
        [
            (None, HIGH_QUALITY_TEXT),
            (1, HIGH_QUALITY_TEXT),
            (2, LOW_QUALITY_TEXT),
            (3, None),
        ],
    )
    labels_df = spark.createDataFrame(
        [(None, 1), (1, None), (2, 0), (2, 1), (3, 0), (9, 1)], LABELS_SCHEMA
    )
    model = fit_quality_model(docs_df, labels_df)
    assert values(
        docs_df.select(quality("text", model).score.alias("score")), "score"
    ) == [0.0, 0.5, 0.5, 0.5]


@pytest.mark.parametrize(
    ("bounds", "lines"), [({"max_documents": 7}, 21), ({"max_lines": 10}, 9)]
)
def test_training_sample_respects_size_limits(spark, monkeypatch, bounds, lines):
    monkeypatch.setattr(quality_module, "fit", lambda levels, line_labels: len(levels))
    docs_df = documents(spark, dict.fromkeys(range(50), "a\nb\nc"))
    labels = [(doc_id, 1) for doc_id in range(90)]
    assert (
        fit_quality_model(
            docs_df, spark.createDataFrame(labels, LABELS_SCHEMA), **bounds
        )
        == lines
    )
