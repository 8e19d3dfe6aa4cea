"""Secret detection in text using three regex rules and a character-level CNN.

Strings that could be credentials are extracted as candidates and classified by the network together with their
context. The network is trained on manually labelled findings: `find_candidates` produces rows to label,
`fit_secret_model` trains on them once a `secret` column is added, and `find_secrets` scans with the fitted model.
"""

import re
from collections.abc import Iterator
from functools import partial
from math import inf
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    inline,
    lit,
    make_valid_utf8,
    pmod,
    xxhash64,
)

from marquee.llm.adam import Weights, minimize, sigmoid
from marquee.llm.char_network import AFTER, BEFORE, Candidate, fit, logits
from marquee.llm.sampling import sample_by_hash
from marquee.llm.texts import apply_text_udf
from marquee.scratch import materialize_with_metrics

MIN_RECALL = 0.99
MAX_TRAINING_FINDINGS = 20_000
CHUNK_BYTES = 1 << 20


class Rule(NamedTuple):
    """A regex rule that reports leftmost non-overlapping matches whose `group` has at least `shortest` characters."""

    kind: str
    pattern: re.Pattern
    group: int = 0
    shortest: int = 0


# Match assignments to credential-like names, cloud access key IDs, and long hexadecimal strings.
RULES = (
    Rule(
        "assign",
        re.compile(
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
        ),
        group=2,
        shortest=6,
    ),
    Rule("access", re.compile("AKIA[A-Z0-9]{16,}")),
    Rule("hex", re.compile("[0-9a-f]{24,}")),
)
MODEL_KIND = "model"

# Group 1 captures the candidate: a token with a digit or an inner capital, an assigned value, or a URL password.
_CANDIDATE_PATTERNS = (
    re.compile(
        r"(?a)(?<![\w+/.~-])(?=[\w+/.~-]{8})(?=[\w+/.~-]*?(?:\d|[a-z][A-Z]))([\w+/.~-]{7,}[\w+/-]={0,2})"
    ),
    re.compile(r"""[:=][ \t]*["']?(?!//)([^\s"'<>,;]{6,})"""),
    re.compile(r"://[^\s/:@]*:([^\s/@]+)@"),
)
_ASSIGNMENT_PATTERN = re.compile(r"""[:=][ \t]*["']?\Z""")

# For calibration, logits are clipped to [-40, 40] and quantized to steps of 1/64.
_LOGIT_STEPS, _LOGIT_LIMIT = 64, 40
_SPAN_FIELDS = {"start": pa.int64(), "end": pa.int64()}
_CANDIDATE_TYPE = pa.struct(
    {**_SPAN_FIELDS, **dict.fromkeys(Candidate._fields, pa.string())}
)
_FINDING_TYPE = pa.struct(
    {"kind": pa.string(), **_SPAN_FIELDS, "probability": pa.float64()}
)


class SecretModel(NamedTuple):
    """Network weights, Platt scaling parameters, and the logit thresholds for unassigned and assigned values."""

    network: Weights
    slope: float
    intercept: float
    thresholds: tuple[float, float]


def _extract_candidates(text: str) -> list[tuple[int, int, Candidate]]:
    spans = sorted(
        {
            match.span(1)
            for pattern in _CANDIDATE_PATTERNS
            for match in pattern.finditer(text)
        }
    )
    return [
        (
            start,
            end,
            Candidate(
                text[max(start - BEFORE, 0) : start],
                text[start:end],
                text[end : end + AFTER],
            ),
        )
        for start, end in spans
    ]


def _is_assigned(candidate: Candidate) -> bool:
    return _ASSIGNMENT_PATTERN.search(candidate.before[-BEFORE:]) is not None


def _compute_quantized_logits(
    network: Weights, candidates: list[Candidate]
) -> np.ndarray:
    return (
        np.floor(
            logits(network, candidates).clip(-_LOGIT_LIMIT, _LOGIT_LIMIT) * _LOGIT_STEPS
        )
        / _LOGIT_STEPS
    )


def find_candidates(
    docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Return one row per candidate with the document ID, `start`, `end`, `before`, `value` and `after`."""

    def extract_batch(texts: list[bytes]) -> list[list[tuple]]:
        candidates_per_text = (
            _extract_candidates(text.decode(errors="replace")) for text in texts
        )
        return [
            [(start, end, *candidate) for start, end, candidate in spans]
            for spans in candidates_per_text
        ]

    return docs.select(
        id_column,
        inline(
            apply_text_udf(
                text_column, extract_batch, pa.list_(_CANDIDATE_TYPE), CHUNK_BYTES
            )
        ),
    )


def _fit_platt_scaling(
    scores: np.ndarray, positives: np.ndarray, negatives: np.ndarray
) -> tuple[float, float]:
    """Fit the Platt scaling slope and intercept from the positive and negative counts at each logit."""
    targets = positives * (positives.sum() + 1) / (positives.sum() + 2) + negatives / (
        negatives.sum() + 2
    )
    totals = positives + negatives

    def gradient(weights: Weights) -> Weights:
        slope, intercept = weights["line"]
        errors = (totals * sigmoid(slope * scores + intercept) - targets) / max(
            totals.sum(), 1
        )
        return {"line": np.array([errors @ scores, errors.sum()])}

    slope, intercept = minimize({"line": np.array([1.0, 0.0])}, gradient, 500, 0.05)[
        "line"
    ]
    return float(slope), float(intercept)


def find_recall_threshold(
    scores: np.ndarray, positives: np.ndarray, min_recall: float
) -> float:
    """Return the highest score threshold that achieves `min_recall` with 95% confidence.

    `positives` holds the number of secrets at each score. If there are too few to reach that confidence, the
    threshold retains all of them; if there are none, it is infinite.
    """
    descending = np.flatnonzero(positives)[np.argsort(-scores[positives > 0])]
    if not len(descending):
        return inf
    total, z = positives.sum(), 1.645
    recalled = np.cumsum(positives[descending])
    wilson_bound = (
        recalled
        + z**2 / 2
        - z * np.sqrt(recalled * (total - recalled) / total + z**2 / 4)
    ) / (total + z**2)
    return float(
        scores[
            descending[
                min(np.searchsorted(wilson_bound, min_recall), len(descending) - 1)
            ]
        ]
    )


def _build_logit_histogram(findings: DataFrame, network: Weights) -> np.ndarray:
    """Aggregate all `findings` into at most about 10,000 rows of (assigned, logit, positives, negatives)."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            candidates = [
                Candidate(**row) for row in batch.select(Candidate._fields).to_pylist()
            ]
            assigned = pa.array(map(_is_assigned, candidates), pa.bool_())
            columns = {
                "assigned": assigned,
                "logit": _compute_quantized_logits(network, candidates),
            }
            yield pa.record_batch({**columns, "secret": batch["secret"]})

    scored = findings.mapInArrow(
        score_batches, "assigned boolean, logit double, secret boolean"
    )
    counts = scored.groupBy("assigned", "logit").agg(
        count_if("secret"), count_if(~col("secret"))
    )
    return np.array(sorted(counts.collect()), float).reshape(-1, 4)


def fit_secret_model(
    findings: DataFrame,
    *,
    min_recall: float = MIN_RECALL,
    max_training_findings: int = MAX_TRAINING_FINDINGS,
) -> SecretModel:
    """Train and calibrate a model on `findings`, with the columns `before`, `value`, `after` and `secret`.

    A quarter of the values are held out, and the network is trained on at most `max_training_findings` of the
    rest. The full holdout set is then used to calibrate it and to choose thresholds that achieve `min_recall`,
    separately for assigned and unassigned values. Thresholds are capped at a calibrated probability of 0.5.

    Findings with a null value or label are ignored, and null context is treated as empty. If the training or
    calibration set contains no secrets, the model reports nothing.
    """
    labelled = findings.filter("value IS NOT NULL AND secret IS NOT NULL").select(
        *(
            make_valid_utf8(coalesce(name, lit(""))).alias(name)
            for name in Candidate._fields
        ),
        col("secret").cast("boolean"),
    )
    is_holdout = pmod(xxhash64("value"), lit(4)) == 0
    labelled, metrics = materialize_with_metrics(
        labelled, "labelled-findings", training=count_if(~is_holdout)
    )
    sample = sample_by_hash(
        labelled.filter(~is_holdout),
        labelled.columns,
        max_training_findings,
        metrics["training"],
    )
    sample = sample.collect()
    network = fit(
        [Candidate(*row[:3]) for row in sample], [row.secret for row in sample]
    )

    assigned, scores, positives, negatives = _build_logit_histogram(
        labelled.filter(is_holdout), network
    ).T
    slope, intercept = _fit_platt_scaling(scores, positives, negatives)
    if not positives.any() or not any(row.secret for row in sample):
        return SecretModel(network, slope, intercept, (inf, inf))
    max_threshold = -intercept / slope if slope > 0 else inf
    unassigned_threshold, assigned_threshold = (
        min(
            find_recall_threshold(scores, positives * (assigned == flag), min_recall),
            max_threshold,
        )
        for flag in (0, 1)
    )
    return SecretModel(
        network, slope, intercept, (unassigned_threshold, assigned_threshold)
    )


def _find_rule_matches(text: str) -> list[tuple]:
    return [
        (rule.kind, *match.span(), None)
        for rule in RULES
        for match in rule.pattern.finditer(text)
        if len(match[rule.group]) >= rule.shortest
    ]


def _scan_texts(model: SecretModel, encoded: list[bytes]) -> list[list[tuple]]:
    texts = [text.decode(errors="replace") for text in encoded]
    findings_per_text = [_find_rule_matches(text) for text in texts]
    entries = [
        (findings, *span)
        for findings, text in zip(findings_per_text, texts)
        for span in _extract_candidates(text)
    ]
    scores = _compute_quantized_logits(
        model.network, [candidate for *_, candidate in entries]
    )
    for (findings, start, end, candidate), score in zip(entries, scores):
        if score >= model.thresholds[_is_assigned(candidate)]:
            findings.append(
                (MODEL_KIND, start, end, sigmoid(model.slope * score + model.intercept))
            )
    return [
        sorted(findings, key=lambda finding: finding[1])
        for findings in findings_per_text
    ]


def find_secrets(text: Column | str, model: SecretModel) -> Column:
    """Scan the full text and return findings with `kind`, `start`, `end` and, for model findings, `probability`.

    Offsets are zero-based code points, and `end` is exclusive. Findings are sorted by start, then by kind: rules
    in `RULES` order, then the model. Findings of different kinds may overlap. Null or empty text has no findings.
    """
    return apply_text_udf(
        text, partial(_scan_texts, model), pa.list_(_FINDING_TYPE), CHUNK_BYTES
    )
