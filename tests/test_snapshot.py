"""Tests for conforming raw logs into snapshots and restoring history from the archive."""

from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from marquee.schemas import SNAPSHOT
from marquee.snapshot.jobs import build_snapshot, restore_history
from marquee.snapshot.titles import conform_titles
from marquee.sources.tables import Written
from tests.rows import (
    at,
    make_title_history,
    day,
    detail,
    history,
    names,
    rating,
    make_raw_logs,
    make_trending_record,
    title,
)
from tests.support import values


def test_keeps_titles_without_details_or_ratings(spark):
    trending_records = [
        make_trending_record(101, release_date="2022-06-15"),
        make_trending_record(202, media_type="tv", title=""),
    ]
    snapshot_df = conform_titles(
        make_raw_logs(spark, [*trending_records, make_trending_record(None)])
    )
    assert values(
        snapshot_df,
        "tmdb_id",
        "title",
        "release_year",
        "genres",
        "networks",
        "imdb_rating",
    ) == [
        (101, "Title 101", 2022, "", "", None),
        (202, "", None, "", "", None),
    ]


def test_deduplication_picks_latest_record_even_with_null_title_or_different_media_type(
    spark,
):
    trending_records = [
        make_trending_record(1, at(0, 1)),
        make_trending_record(1, at(0, 2), title=None),
        make_trending_record(2, at(0, 1)),
        make_trending_record(2, at(0, 2), media_type="tv"),
        make_trending_record(3, title="Greater text", raw_json='{"b": 1}'),
        make_trending_record(3, title="Smaller text", raw_json='{"a": 1}'),
    ]
    snapshot_df = conform_titles(make_raw_logs(spark, trending_records))
    assert values(snapshot_df, "media_type", "title") == [
        ("movie", "Greater text"),
        ("tv", "Title 2"),
    ]


def test_joins_same_day_details_and_latest_rating(spark):
    logs = make_raw_logs(
        spark,
        [
            make_trending_record(1),
            make_trending_record(1, at(1)),
            make_trending_record(2),
        ],
        [
            detail(1, imdb_id="tt1", genres=names("Action", "Drama")),
            detail(2, imdb_id=None),
        ],
        [
            rating("tt1", 7.0),
            rating("tt1", 8.5, 20, at(5)),
            rating("tt1", 9.0, 10, at(5)),
            rating(None, 1.0),
        ],
    )
    assert values(
        conform_titles(logs), "snapshot_date", "tmdb_id", "genres", "imdb_rating"
    ) == [
        (day(0), 1, "Action|Drama", 8.5),
        (day(0), 2, "", None),
        (day(1), 1, "", None),
    ]


def test_rebuild_is_idempotent_and_clears_empty_date_with_warning(
    spark, working, caplog
):
    table = working.dated(SNAPSHOT)
    table.merge(history(spark, make_title_history(9, [1.0, 1.0, 1.0])))
    logs = make_raw_logs(
        spark, [make_trending_record(303), make_trending_record(404, at(2))]
    )
    for _ in range(2):
        assert build_snapshot(table, logs, [day(0), day(1)]) == Written(1, (day(0),))
    assert values(table.read(), "snapshot_date", "tmdb_id") == [
        (day(0), 303),
        (day(2), 9),
    ]
    assert f"no usable trending rows on {day(1)}" in caplog.text


def test_restore_skips_run_date_and_existing_dates(spark, working, published):
    table = working.dated(SNAPSHOT)
    archive = published.dated(SNAPSHOT)
    archive.merge(history(spark, make_title_history(1, [1.0, 2.0, 3.0])))
    table.merge(history(spark, [title(2, 1)]))
    assert restore_history(table, archive.path, day(2)) == Written(1, (day(0),))
    assert restore_history(table, archive.path, day(2)) == Written()
    assert values(table.read(), "snapshot_date", "tmdb_id") == [
        (day(0), 1),
        (day(1), 2),
    ]


def test_restore_is_noop_for_missing_or_empty_archive(working, published):
    archive = published.dated(SNAPSHOT)
    assert restore_history(working.dated(SNAPSHOT), archive.path, day()) == Written()
    archive.create()
    assert restore_history(working.dated(SNAPSHOT), archive.path, day()) == Written()


@pytest.mark.parametrize(
    "stored_date",
    [
        pa.array(["2024-01-15"]),
        pa.array(["2024-01-15 00:00:00"]),
        pa.array([datetime(2024, 1, 15)], pa.timestamp("us")),
        pa.array([datetime(2024, 1, 15)], pa.timestamp("ns")),
        pa.array([datetime(2024, 1, 15, tzinfo=UTC)], pa.timestamp("us", "UTC")),
    ],
    ids=lambda column: str(column.type),
)
def test_restore_maps_external_archive_columns_by_name(working, tmp_path, stored_date):
    path = str(tmp_path / "archive.parquet")
    columns = {
        "title": ["A"],
        "releaseYear": [1999.0],
        "tmdbId": [7],
        "snapshotDate": stored_date,
        "x": [1],
    }
    pq.write_table(pa.table(columns), path)
    table = working.dated(SNAPSHOT)
    restore_history(table, path, day(1))
    restored = values(
        table.read(), "snapshot_date", "tmdb_id", "title", "release_year", "budget"
    )
    assert restored == [(day(), 7, "A", 1999, None)]
