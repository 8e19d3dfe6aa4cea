"""Document quality scoring with a line-level conditional random field (CRF).

The CRF gives each line a probability of being good. A document's quality is the mean of these probabilities weighted
by line length, i.e. the expected fraction of its text that is good. The text is the model's only input.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, length, xxhash64

from marquee.llm.adam import Weights
from marquee.llm.line_crf import NUM_FEATURES, extract_features, fit, compute_marginals
from marquee.llm.sampling import sample_by_hash
from marquee.llm.texts import apply_text_udf
from marquee.scratch import materialize, materialize_with_metrics

MIN_QUALITY = 0.3
MAX_TRAINING_DOCUMENTS = 15_000
MAX_TRAINING_LINES = 1_000_000
CHUNK_BYTES = 1 << 20

_QUALITY = pa.struct({"score": pa.float64(), "line_scores": pa.list_(pa.float64())})


def _extract_packed_features(texts: list[bytes]) -> list[bytes]:
    features = extract_features(texts)
    return [
        levels.tobytes()
        for levels in np.split(features.levels, np.cumsum(features.lengths)[:-1])
    ]


def _score_texts(model: Weights, texts: list[bytes]) -> list[tuple[float, np.ndarray]]:
    features = extract_features(texts)
    line_scores = compute_marginals(model, features.levels, features.lengths)
    text_indices = np.repeat(np.arange(len(texts)), features.lengths)
    good_bytes, total_bytes = (
        np.bincount(text_indices, sizes, len(texts))
        for sizes in (line_scores * features.sizes, features.sizes)
    )
    return list(
        zip(
            good_bytes / np.maximum(total_bytes, 1),
            np.split(line_scores, np.cumsum(features.lengths)[:-1]),
        )
    )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_documents: int = MAX_TRAINING_DOCUMENTS,
    max_lines: int = MAX_TRAINING_LINES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> Weights:
    """Fit the CRF on documents whose `quality` in `labels` is 1 (good) or 0 (bad). Lines inherit the document label.

    Training uses a sample, selected by id hash, of at most `max_documents` whole documents with at most `max_lines`
    lines in total. Other label values, null ids and ids with conflicting labels are ignored. If there are no
    labelled lines, the model scores every line 0.5.
    """
    valid_labels = labels.filter(col("quality").isin(0, 1)).select(
        col(id_column).alias("id"), "quality"
    )
    texts = docs.select(col(id_column).alias("id"), col(text_column).alias("text"))
    consistent_labels = (
        valid_labels.groupBy("id")
        .agg(avg("quality").alias("good"))
        .filter("good IN (0, 1)")
    )
    matched_labels, metrics = materialize_with_metrics(
        consistent_labels.join(texts, "id", "left_semi"),
        "quality-labels",
        ids=count("*"),
    )
    sampled_labels = sample_by_hash(
        matched_labels, ["id"], max_documents, metrics["ids"]
    )
    features = texts.join(broadcast(sampled_labels), "id").select(
        xxhash64("id").alias("lot"),
        "good",
        apply_text_udf(
            "text", _extract_packed_features, pa.binary(), CHUNK_BYTES
        ).alias("levels"),
    )
    sample = materialize(
        features.withColumn("lines", length("levels") / NUM_FEATURES), "quality-sample"
    )
    line_counts = (
        sample.groupBy("lot")
        .agg(F.sum("lines").alias("lines"))
        .filter(col("lines") <= max_lines)
    )
    within_limit = line_counts.withColumn(
        "so_far", F.sum("lines").over(Window.orderBy("lot"))
    ).filter(col("so_far") <= max_lines)
    rows = sorted(
        sample.filter("lines > 0")
        .join(broadcast(within_limit), "lot", "left_semi")
        .collect()
    )
    levels = np.frombuffer(b"".join(row.levels for row in rows), np.uint8).reshape(
        -1, NUM_FEATURES
    )
    return fit(
        levels,
        np.repeat(
            [row.good for row in rows], np.array([row.lines for row in rows], int)
        ),
    )


def quality(text: Column | str, model: Weights) -> Column:
    """Return a struct of the text's quality `score`, from 0 to 1, and the `line_scores` of its non-blank lines.

    Null, empty and blank texts score 0.
    """
    return apply_text_udf(text, partial(_score_texts, model), _QUALITY, CHUNK_BYTES)


def drop_low_quality(
    docs: DataFrame,
    model: Weights,
    *,
    min_score: float = MIN_QUALITY,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows of `docs` whose text scores at least `min_score`. Duplicate rows are preserved."""
    return docs.filter(quality(text_column, model)["score"] >= min_score)
