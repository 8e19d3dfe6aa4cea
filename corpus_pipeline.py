"""Corpus pipeline: quality filtering, line and near-duplicate deduplication, decontamination and tokenisation.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages except the last
preserve the input schema, including extra columns. Empty input produces empty output, and ids may be null or
duplicated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from marquee.llm.decontamination import drop_contaminated
from marquee.llm.line_dedup import drop_duplicate_lines
from marquee.llm.near_duplicates import drop_near_duplicates
from marquee.llm.quality import drop_low_quality
from marquee.llm.queries import train_quality_model, read_table, tokenize
from marquee.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, blank and low-quality documents using a classifier trained on the labels in `sf_dir`."""
    return drop_low_quality(docs, train_quality_model(spark, sf_dir))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines, drop documents that end up blank, and recompute `n_chars` if present."""
    deduped_df = drop_duplicate_lines(docs, counts=False).filter(
        col("text").rlike(r"\S")
    )
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (five-word shingles, similarity of at least 0.8)."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a ten-word n-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, with hashes of the ids and the decoded text. Null text yields no tokens."""
    return tokenize(docs)


STAGES = [
    ("quality", filter_quality),
    ("line_dedup", dedup_lines),
    ("near_dedup", dedup_documents),
    ("decontamination", decontaminate),
    ("bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
