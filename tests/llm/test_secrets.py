"""Tests for secret scanning. All credentials in this module are synthetic."""

import random
import string

import numpy as np
import pytest

from marquee.llm import char_network
from marquee.llm.char_network import Candidate
from marquee.llm.secrets import (
    MODEL_KIND,
    find_candidates,
    find_secrets,
    fit_secret_model,
    find_recall_threshold,
)
from tests.llm import brute_force
from tests.llm.corpus import documents, generate_text
from tests.support import values

FINDINGS_SCHEMA = "before string, value string, after string, secret boolean"


def labelled_findings(seed, count):
    """Generate labelled findings, some classifiable only by context and others only by their characters."""
    rng = random.Random(seed)

    def make_token(alphabet):
        return "7" + "".join(rng.choices(alphabet, k=rng.randint(12, 22)))

    def make_finding(index):
        prefix, value, is_secret = rng.choice(
            [
                (" Bearer ", make_token("0123456789abcdef"), True),
                (" commit ", make_token("0123456789abcdef"), False),
                (" ", make_token(string.ascii_letters + string.digits), True),
                (" ", make_token(string.digits), False),
                (" pwd=", make_token(string.ascii_lowercase), True),
                (" user=", make_token(string.ascii_lowercase), False),
            ]
        )
        return (
            generate_text(index, 4) + prefix,
            value,
            " " + generate_text(-index, 3),
            is_secret,
        )

    return [make_finding(index) for index in range(count)]


@pytest.fixture(scope="module")
def model(spark):
    incomplete_rows = [
        (None, "no context 1", None, False),
        ("a", None, "b", True),
        ("a", "no label 1", "b", None),
    ]
    return fit_secret_model(
        spark.createDataFrame(
            labelled_findings(1, 6_000) + incomplete_rows, FINDINGS_SCHEMA
        )
    )


def scan(spark, texts, model):
    findings_df = documents(spark, dict(enumerate(texts))).select(
        "doc_id", find_secrets("text", model)
    )
    return [findings for _, findings in sorted(findings_df.collect())]


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: value.astype(float)
        for name, value in char_network.init_weights(rng).items()
    }
    symbols, candidate_indices = char_network.encode_windows(
        [Candidate("key=", "aB3é" * 15, " x"), Candidate("", "12345678", "")]
    )
    labels = np.array([1.0, 0.0])[candidate_indices]

    def compute_loss(weights):
        logits = char_network.forward(weights, symbols).logits
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for name, gradient in char_network.compute_gradient(
        weights, symbols, labels
    ).items():
        perturbation = rng.normal(0, 1e-7, gradient.shape)
        loss_delta = compute_loss(
            {**weights, name: weights[name] + perturbation}
        ) - compute_loss(weights)
        assert (gradient * perturbation).sum() == pytest.approx(loss_delta, rel=1e-3)


def test_detects_unseen_secrets_from_characters_and_context_with_calibrated_probabilities(
    spark, model
):
    cases = labelled_findings(2, 1_500)
    scan_results = scan(spark, ["".join(case[:3]) for case in cases], model)
    detections = [
        (is_secret, finding.probability)
        for (before, value, _, is_secret), findings in zip(cases, scan_results)
        for finding in findings
        if finding[:3] == (MODEL_KIND, len(before), len(before + value))
    ]
    labels, probabilities = np.array(detections).T
    assert (
        labels.sum() >= 0.98 * sum(case[3] for case in cases) and labels.mean() >= 0.98
    )
    assert probabilities.mean() == pytest.approx(labels.mean(), abs=0.02)


def test_threshold_meets_target_recall_with_margin():
    scores = np.arange(1_000.0)
    assert 80 <= find_recall_threshold(scores, np.ones(1_000), 0.9) < 100
    assert find_recall_threshold(scores, (scores >= 995) * 1.0, 0.9) == 995
    assert find_recall_threshold(scores, np.zeros(1_000), 0.9) == np.inf


def test_rule_findings_match_reference_patterns(spark, model):
    rng = random.Random(3)
    parts = ["PassWord", "ſecret", "api_key", "token", '"', " ", "=", ":", "😀"]
    parts += ["AKIA", "Z9" * 4, "ab01" * 3, "x.", "\n"]
    texts = ["".join(rng.choices(parts, k=60)) for _ in range(400)]
    texts += [None, "", f"{generate_text(1, 200_000)} token={'0a' * 100_000}"]
    rule_findings = [
        [finding[:3] for finding in findings if finding.kind != MODEL_KIND]
        for findings in scan(spark, texts, model)
    ]
    assert rule_findings == [brute_force.find_secret_matches(text) for text in texts]
    assert {kind for findings in rule_findings for kind, *_ in findings} == {
        "assign",
        "access",
        "hex",
    }


def test_extracts_candidates_for_labelling(spark):
    text = "é plainwordsonly pin: 'opensesame' db://me:hunter@host and camelCaseName."
    candidates_df = find_candidates(
        documents(spark, [(None, text), (1, None), (2, "")])
    )
    assert values(candidates_df, "value") == [
        "camelCaseName",
        "hunter",
        "hunter@host",
        "opensesame",
    ]
    for row in candidates_df.collect():
        assert text[row.start : row.end] == row.value and row.before + row.value in text


def test_untrained_model_reports_only_rule_findings(spark):
    untrained_model = fit_secret_model(spark.createDataFrame([], FINDINGS_SCHEMA))
    assert scan(spark, ["token=aB3dE5gH7jK9"], untrained_model) == [
        [("assign", 0, 18, None)]
    ]
    assert scan(spark, [], untrained_model) == []
