"""Ingestion queries over a data directory. Each load replays the captured files and writes to new tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from marquee.functions.json_fields import joined_names
from marquee.ingest import details, dumps, jobs
from marquee.ingest.dumps import DumpSpec
from marquee.ingest.feed import Feed, assemble_pulls, failed_pulls, explode_pull_records
from marquee.schemas import DETAIL_RESPONSES, FEED_PAGES, RAW_DETAILS, RAW_TRENDING
from marquee.scratch import cached
from marquee.sources.datasets import read_dataset, read_history
from marquee.sources.replay import replay_landing
from marquee.sources.tables import TableFolder


def ingest_trending_feed(
    spark: SparkSession, data_dir: str, feed: Feed = Feed()
) -> DataFrame:
    """Load the landed pages of one feed and return the raw trending rows for both movies and shows."""
    landing = replay_landing(spark, data_dir, [FEED_PAGES])
    tables = TableFolder.in_scratch(spark, "working")
    with cached(assemble_pulls(landing.read(FEED_PAGES), feed)) as pulls_df:
        jobs.load_trending(tables, pulls_df)
    return tables.dated(RAW_TRENDING).read().drop("raw_json", "ingest_date")


def ingest_title_details(
    spark: SparkSession, data_dir: str, feed: Feed = Feed()
) -> DataFrame:
    """Load the details of every trending record and return them with their genre and network names."""
    landing = replay_landing(spark, data_dir, [FEED_PAGES, DETAIL_RESPONSES])
    tables = TableFolder.in_scratch(spark, "working")
    jobs.load_details(
        tables,
        assemble_pulls(landing.read(FEED_PAGES), feed),
        landing.read(DETAIL_RESPONSES),
    )
    name_columns = {
        "genre_names": joined_names(col("genres")),
        "network_names": joined_names(col("networks")),
    }
    raw_details_df = tables.dated(RAW_DETAILS).read()
    return raw_details_df.withColumns(name_columns).drop(
        "genres", "networks", "raw_json", "ingest_date"
    )


def _ingest_dump(spark: SparkSession, data_dir: str, spec: DumpSpec) -> DataFrame:
    landing = replay_landing(spark, data_dir, [spec.landed])
    tables = TableFolder.in_scratch(spark, "working")
    jobs.load_dump(tables, landing.read(spec.landed), spec)
    return tables.dated(spec.raw_table).read().drop("ingest_date")


def ingest_basics_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the catalog dumps and return the raw rows for films and series."""
    return _ingest_dump(spark, data_dir, dumps.BASICS)


def ingest_ratings_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ratings dumps and return the typed, validated raw rows."""
    return _ingest_dump(spark, data_dir, dumps.RATINGS)


def failed_feed_pulls(
    spark: SparkSession, data_dir: str, feed: Feed = Feed()
) -> DataFrame:
    """Return the failed pulls with the page to retry and the failure reason."""
    return failed_pulls(assemble_pulls(read_dataset(spark, data_dir, FEED_PAGES), feed))


def rejected_dump_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the malformed lines from both dumps with their rejection reason."""

    def read_rejected_lines(spec: DumpSpec) -> DataFrame:
        parsed_df = dumps.parse_lines(read_dataset(spark, data_dir, spec.landed), spec)
        return dumps.get_rejected_lines(parsed_df).select(
            lit(spec.landed.name).alias("dump"), "*"
        )

    return read_rejected_lines(dumps.BASICS).unionByName(
        read_rejected_lines(dumps.RATINGS)
    )


def failed_detail_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failed detail requests to retry, with their failure reason."""
    records_df = explode_pull_records(
        assemble_pulls(read_dataset(spark, data_dir, FEED_PAGES))
    )
    responses_df = read_dataset(spark, data_dir, DETAIL_RESPONSES)
    return details.failed_lookups(
        details.join_responses(details.build_detail_requests(records_df), responses_df)
    )


def lookup_title_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid detail record for every title in the history table."""
    responses_df = read_dataset(spark, data_dir, DETAIL_RESPONSES)
    return details.look_up_details(read_history(spark, data_dir), responses_df)
