"""Tests for the streaming jobs with late data, duplicates and failures.

After each input batch is written, the job is run, its last checkpoint commit is deleted, and it is run
again. This simulates a crash just before the commit, so every micro-batch is processed twice.
"""

import re
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from marquee import schemas
from marquee.streaming.feed import FEED_HEALTH, join_new_pairs, read_enriched
from marquee.streaming.jobs import STREAM_JOBS
from marquee.streaming.runtime import run_available_now
from marquee.streaming.sessions import read_sessions
from marquee.streaming.snapshots import LIVE_TRACKER
from tests.rows import (
    at,
    day,
    detail,
    page,
    rating,
    record,
    make_trending_record,
    title,
)
from tests.support import fail_writes_to, get_physical_plan, values, write_parquet


@pytest.fixture
def deliver(working, tmp_path, configure):
    """Return a function that writes one list of rows per job source, runs the job and replays the batch."""
    configure({"spark.sql.shuffle.partitions": "2"})
    input_dir = str(tmp_path / "inbox")
    batch_ids = count()

    def run_batch(job_name, *rows_per_source):
        job = STREAM_JOBS[job_name]
        batch_id = next(batch_ids)
        for source, rows in zip(job.sources, rows_per_source, strict=True):
            write_parquet(f"{input_dir}/{source.name}/{batch_id}.parquet", source, rows)
        run_available_now(job.writer(input_dir, working))
        (commit_file,) = Path(working.path).glob(f"checkpoints/*/commits/{batch_id}")
        commit_file.unlink()
        commit_file.with_name(f".{batch_id}.crc").unlink(missing_ok=True)
        run_available_now(job.writer(input_dir, working))
        assert commit_file.exists()

    return run_batch


def test_pull_is_written_exactly_once_after_all_pages_arrive(deliver, working):
    def read_output():
        return values(
            working.dated(schemas.RAW_TRENDING).read(),
            "pull_id",
            "record_no",
            "tmdb_id",
        )

    first_page, second_page = (
        page(1, page_no, [record(10 * page_no)], total_pages=2) for page_no in (1, 2)
    )
    deliver("feed", [second_page, page(2, 1, [record(5)], total_pages=2)])
    assert read_output() == []
    deliver("feed", [first_page, first_page, page(2, 2, body=None)])
    assert read_output() == [(1, 1, 10), (1, 2, 20)]
    deliver("feed", [first_page, second_page])
    assert read_output() == [(1, 1, 10), (1, 2, 20)]


def test_snapshot_applies_late_details_and_ratings_and_drops_latest_record_with_null_title(
    deliver, working
):
    def read_output():
        return values(
            working.dated(schemas.SNAPSHOT).read(),
            "snapshot_date",
            "title",
            "imdb_rating",
        )

    deliver(
        "snapshot",
        [make_trending_record(1, at(0), title="New"), make_trending_record(2, at(1))],
        [],
        [rating("tt1", 6.0)],
    )
    assert read_output() == [(day(0), "New", None), (day(1), "Title 2", None)]
    late_records = [
        make_trending_record(1, at(0, 1), title="Old"),
        make_trending_record(2, at(1, 9), title=None),
    ]
    deliver("snapshot", late_records, [detail(1, imdb_id="tt1")], [])
    assert read_output() == [(day(0), "New", 6.0)]
    deliver(
        "snapshot",
        [],
        [],
        [rating("tt1", 8.0, stamp=at(9)), rating("tt1", 1.0, stamp=at(-9))],
    )
    assert read_output() == [(day(0), "New", 8.0)]


def test_feed_stream_is_stateless_and_avoids_python_udfs(working, tmp_path):
    write_parquet(
        f"{tmp_path}/feed_pages/0.parquet",
        schemas.FEED_PAGES,
        [page(1, 1, [record(1)])],
    )
    query = (
        STREAM_JOBS["feed"]
        .writer(str(tmp_path), working)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    assert query.lastProgress.stateOperators == []
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(query))


@pytest.fixture
def rated_days(deliver, working):
    """Return a snapshot table in which title 1 is rated on two dates and title 2 on a third."""
    events = [(1, at(0)), (1, at(1)), (2, at(2))]
    details = [
        detail(tmdb_id, timestamp, imdb_id=f"tt{tmdb_id}")
        for tmdb_id, timestamp in events
    ]
    deliver(
        "snapshot",
        [make_trending_record(*event) for event in events],
        details,
        [rating("tt1", 6.0), rating("tt2", 7.0)],
    )
    return working.dated(schemas.SNAPSHOT)


def test_rewrites_only_partitions_with_changed_ratings(deliver, rated_days):
    files_before = sorted(rated_days.read().inputFiles())
    unaffected_files = rated_days.read([day(2)]).inputFiles()
    deliver(
        "snapshot",
        [],
        [],
        [rating("tt1", 6.0), rating("tt2", 7.0, stamp=at(5)), rating("tt9", 1.0)],
    )
    assert sorted(rated_days.read().inputFiles()) == files_before
    deliver(
        "snapshot",
        [],
        [],
        [rating("tt1", None, 200, at(5)), rating("tt2", 2.0, stamp=at(3))],
    )
    assert values(rated_days.read(), "imdb_rating", "imdb_vote_count") == [
        (None, 200),
        (None, 200),
        (7.0, 100),
    ]
    assert rated_days.read([day(2)]).inputFiles() == unaffected_files


def test_rating_upserted_before_crash_is_applied_to_snapshots_on_restart(
    rated_days, working, tmp_path, monkeypatch
):
    input_dir = str(tmp_path / "inbox")
    write_parquet(
        f"{input_dir}/ratings_log/new.parquet",
        schemas.RATINGS_LOG,
        [rating("tt1", 9.0, stamp=at(5))],
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        fail_writes_to(patch, rated_days.path)
        run_available_now(STREAM_JOBS["snapshot"].writer(input_dir, working))
    run_available_now(STREAM_JOBS["snapshot"].writer(input_dir, working))
    assert values(rated_days.read(), "imdb_rating") == [7.0, 9.0, 9.0]


def test_late_record_recomputes_only_its_date_and_the_next(deliver, working):
    table = working.dated(LIVE_TRACKER)
    deliver(
        "tracker",
        [
            make_trending_record(1, at(1), popularity=60.0),
            make_trending_record(2, at(1)),
            make_trending_record(2, at(2)),
        ],
    )
    unaffected_files = table.read([day(2)]).inputFiles()
    deliver("tracker", [make_trending_record(1, at(0), popularity=40.0)])
    assert values(
        table.read([day(1)]), "tmdb_id", "trend_direction", "velocity_label"
    ) == [
        (1, "rising", "breakout"),
        (2, "new", "fading"),
    ]
    assert (table.dates(), table.read([day(2)]).inputFiles()) == (
        [day(0), day(1), day(2)],
        unaffected_files,
    )


def test_genre_is_added_on_third_occurrence_and_existing_genres_are_kept(
    deliver, working
):
    def read_output():
        genres_df = working.dated(schemas.GENRE_PERFORMANCE).read()
        return values(genres_df, "genre", "title_count", "avg_popularity")

    deliver("genres", [title(1, genres="A|A|B|B|B|C|C|C", popularity=10.0)])
    assert read_output() == [("B", 3, 10.0), ("C", 3, 10.0)]
    deliver("genres", [title(2, genres="A|B", popularity=70.0)])
    assert read_output() == [("A", 3, 30.0), ("B", 4, 25.0), ("C", 3, 10.0)]


def test_feed_health_deduplicates_and_counts_late_rows_by_event_hour(deliver, working):
    early_record = make_trending_record(0, at(0, 6.5), title=None)
    deliver(
        "health",
        [
            early_record,
            early_record,
            make_trending_record(1, at(30, 7), popularity=None),
        ],
    )
    deliver(
        "health", [early_record, make_trending_record(2, at(0, 6), popularity=70.0)]
    )
    assert values(working.dated(FEED_HEALTH).read().drop("ingest_date")) == [
        (at(0, 6), 2, 1, 1, 0, 70.0),
        (at(30, 7), 1, 0, 0, 1, None),
    ]


def test_enrichment_appends_each_joined_pair_once_regardless_of_arrival_order(
    deliver, working
):
    deliver(
        "enrichment",
        [make_trending_record(1), make_trending_record(None)],
        [detail(2, runtime=2), detail(None)],
    )
    trending_records = [
        make_trending_record(1),
        make_trending_record(2),
        make_trending_record(2, title="Renamed"),
        make_trending_record(2, media_type="tv"),
    ]
    details = [detail(1, runtime=1), detail(1, at(1), runtime=9), detail(2, runtime=2)]
    deliver("enrichment", trending_records, details)
    pairs = values(read_enriched(working), "title", "runtime")
    assert pairs == [("Renamed", 2), ("Title 1", 1), ("Title 2", 2)]


def test_incremental_join_produces_only_pairs_completed_by_current_batch(spark):
    log_df = spark.sql("""
        SELECT 1L AS tmdb_id, 'movie' AS media_type, TIMESTAMP_NTZ'2024-01-15' AS ingested_at,
               DATE'2024-01-15' AS ingest_date, 'Title' AS title, 'tt1' AS imdb_id, 0L AS revenue,
               CAST(batch_id AS double) AS popularity, batch_id AS runtime, stream_no, batch_id
        FROM VALUES (0, 1), (0, 2), (1, 1), (1, 2) AS arrivals(stream_no, batch_id)
    """)
    pairs_df = join_new_pairs(log_df, 2)
    assert not [
        line
        for line in get_physical_plan(pairs_df).splitlines()
        if "Join" in line and "batch_id" in line
    ]
    assert values(pairs_df, "popularity", "runtime") == [(1.0, 2), (2.0, 1), (2.0, 2)]


def test_late_record_merges_two_sessions(deliver, working):
    deliver(
        "sessions",
        [
            make_trending_record(1, at(0)),
            make_trending_record(1, at(2)),
            make_trending_record(1, at(3, 6.001)),
            make_trending_record(0),
        ],
    )
    assert values(read_sessions(working), "first_seen_at") == [
        at(0),
        at(2),
        at(3, 6.001),
    ]
    deliver(
        "sessions",
        [
            make_trending_record(1, at(1), popularity=80.0),
            make_trending_record(1, at(1), popularity=None),
        ],
    )
    merged_session = (1, at(0), at(2), 4, 80.0)
    separate_session = (1, at(3, 6.001), at(3, 6.001), 1, 50.0)
    assert values(read_sessions(working)) == [merged_session, separate_session]
