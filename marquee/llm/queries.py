"""Corpus reports over a data directory containing the `documents`, `labels`, `benchmark` and `pages` tables.

Each report runs one operator over a full table and returns large values as digests, so that runs can be compared.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    get,
    lit,
    sha2,
    size,
    sort_array,
)

from marquee.llm.adam import Weights
from marquee.llm.bpe import BytePairTokenizer
from marquee.llm.decontamination import find_contamination
from marquee.llm.licenses import find_licenses, get_license_labels
from marquee.llm.line_dedup import drop_duplicate_lines
from marquee.llm.near_duplicates import find_near_duplicate_groups
from marquee.llm.quality import MIN_QUALITY, fit_quality_model, quality
from marquee.llm.sharding import assign_shards
from marquee.llm.texts import to_utf8
from marquee.llm.warc_captures import assemble_captures, resolve_revisits
from marquee.llm.warc_files import PAGE_ID_FIELD, read_records, write_archives
from marquee.scratch import materialize, scratch_path

NUM_SHARDS = 24
VOCABULARY_FILE = "word_bpe_49k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with all of its columns."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set, whose labels are excluded from training."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def _concat_sha256(values: Column, separator: str) -> Column:
    return sha2(concat_ws(separator, values), 256)


def train_quality_model(spark: SparkSession, data_dir: str) -> Weights:
    """Train the quality model on a data directory, excluding the held-out labels."""
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out())
    return fit_quality_model(read_table(spark, data_dir, "documents"), labels)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot across 24 shards of roughly equal byte size.

    Shards are balanced by size rather than determined by a key, so `grown_shard` (the assignment after adding a
    25th shard) is always null.
    """
    return assign_shards(read_table(spark, data_dir, "documents"), NUM_SHARDS).select(
        "doc_id",
        "size",
        crc32(to_utf8("text")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, based on two-word shingles, and whether the document is kept."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=2
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap with the benchmark, and which items they match."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_ids = sort_array(array_distinct(col("matches.item_id").cast("array<string>")))
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size(item_ids).cast("bigint").alias("n_items"),
        _concat_sha256(item_ids, ",").alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        "longest_match",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives with payload deduplication, then read them back."""

    def get_page_id(metadata_column: str) -> Column:
        return get(metadata_column, 0)["fields"][PAGE_ID_FIELD].cast("bigint")

    archive_dir = scratch_path(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), archive_dir, datetime.now(UTC))
    records = materialize(read_records(spark, archive_dir), "warc-records")
    return resolve_revisits(assemble_captures(records)).select(
        get_page_id("metadata").alias("page_id"),
        "payload_bytes",
        col("payload_sha256").alias("payload_digest"),
        "record_type",
        get_page_id("original_metadata").alias("refers_to"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and whether it was held out of training."""
    score = quality("text", train_quality_model(spark, data_dir))["score"]
    scored = read_table(spark, data_dir, "documents").select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= MIN_QUALITY).cast("int"))


def tokenize(docs: DataFrame) -> DataFrame:
    """Return each document's `token_ids`, token count, and digests of the ids and the decoded text."""
    tokenizer = BytePairTokenizer(docs.sparkSession, VOCABULARY_FILE)
    token_ids = col("coded.ids")
    return docs.select("doc_id", tokenizer.round_trip("text").alias("coded")).select(
        "doc_id",
        size(token_ids).cast("bigint").alias("n_tokens"),
        _concat_sha256(token_ids.cast("array<string>"), " ").alias("ids_sha256"),
        sha2("coded.decoded", 256).alias("decoded_sha256"),
        token_ids.alias("token_ids"),
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and the decoded text."""
    return tokenize(read_table(spark, data_dir, "documents")).drop("token_ids")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence mentions (`base_labels`), all detected licences (`labels`) and top confidence."""
    scanned = read_table(spark, data_dir, "documents").select(
        "doc_id", find_licenses("text").alias("scan")
    )
    matches = col("scan.matches")
    mentions = F.filter(matches, lambda match: match["kind"] == "mention")
    return scanned.select(
        "doc_id",
        "scan.n_words",
        size(mentions).cast("bigint").alias("n_base"),
        array_min(mentions["start"]).alias("first_word"),
        array_max(mentions["start"]).alias("last_word"),
        concat_ws(",", get_license_labels(mentions)).alias("base_labels"),
        concat_ws(",", get_license_labels(matches)).alias("labels"),
        coalesce(array_max(matches["confidence"]), lit(0.0)).alias("score"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without lines that duplicate an earlier line, exactly or within one word edit."""
    deduplicated = drop_duplicate_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduplicated.select("doc_id", "n_lines", "n_removed", "text")
