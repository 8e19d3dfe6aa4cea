"""End-to-end tests for the daily refresh and repair jobs, run through the CLI."""

import json

import pytest

from marquee import cli, schemas
from marquee.metrics.jobs import build_metrics
from marquee.plans.publishing import publish
from marquee.plans.repair import BackfillResult, backfill_gaps
from marquee.schemas import METRIC_TABLES, SNAPSHOT, TRENDING_TRACKER
from marquee.sources.landing import Landing
from marquee.streaming.snapshots import LIVE_TRACKER
from tests.rows import (
    at,
    make_title_history,
    day,
    history,
    lines,
    page,
    make_raw_logs,
    record,
    response,
    make_trending_record,
)
from tests.support import (
    assert_metrics_match_snapshots,
    fail_writes_to,
    make_df,
    values,
    write_parquet,
)


@pytest.fixture
def land(spark, tmp_path):
    """Return a function that writes a day's feed page, details and ratings dump for movie 1 to the landing zone."""
    landing = Landing(spark, str(tmp_path / "landing"))

    def land_day(offset, popularity, rating=7.0, pull_id=1):
        payload = {"external_ids": {"imdb_id": "tt1"}}
        rows_by_source = {
            schemas.FEED_PAGES: [
                page(
                    pull_id, 1, [record(1, popularity=popularity)], pulled_at=at(offset)
                )
            ],
            schemas.DETAIL_RESPONSES: [
                response(pull_id, "/movie/1", payload, fetched_at=at(offset))
            ],
            schemas.RATINGS_DUMP: lines(f"tt1\t{rating}\t10", offset=offset),
        }
        for source, rows in rows_by_source.items():
            landing.write(source, make_df(spark, source, rows))

    return land_day


@pytest.fixture
def marquee(spark, tmp_path, capsys):
    """Return a CLI runner that maps each directory option to ``tmp_path/<option>`` and returns stdout."""

    def run_cli(command, *args):
        name, *dir_options = command.split()
        path_args = [
            arg
            for option in dir_options
            for arg in (option, str(tmp_path / option.lstrip("-")))
        ]
        cli.main([name, *map(str, args), *path_args])
        return capsys.readouterr().out

    return run_cli


REFRESH_COMMAND = "refresh --landing --working --published"


def test_refresh_is_incremental_and_recovers_from_failure(
    land, marquee, working, published, monkeypatch
):
    land(0, 40.0, rating=7.0)
    land(1, 60.0, rating=8.0, pull_id=2)
    report = json.loads(marquee(REFRESH_COMMAND, "--date", day(0)))
    assert [result["rows"] for result in report.values()] == [
        1,
        1,
        0,
        1,
        0,
        1,
        1,
        0,
        0,
        1,
        0,
    ]

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up"):
        fail_writes_to(patch, working.dated(schemas.CONTENT_VELOCITY).path)
        marquee(REFRESH_COMMAND, "--date", day(1))
    assert published.dated(SNAPSHOT).dates() == [day(0), day(1)]
    assert values(published.dated(TRENDING_TRACKER).read(), "snapshot_date") == [day(0)]

    marquee(REFRESH_COMMAND, "--date", day(1))
    assert values(published.dated(SNAPSHOT).read(), "popularity", "imdb_rating") == [
        (40.0, 7.0),
        (60.0, 8.0),
    ]
    assert_metrics_match_snapshots(published)
    assert "↑" in marquee("report --published", "top_trending", "--day", day(1))
    assert "rising" in marquee(
        "sql --working", "SELECT trend_direction FROM trending_tracker"
    )


def test_late_data_also_recomputes_next_day(land, marquee, published):
    land(0, 40.0)
    land(1, 60.0, pull_id=2)
    date_range_args = ("--first", day(0), "--last", day(1))
    marquee("load --landing --working", *date_range_args)
    marquee("rebuild --working", *date_range_args)
    marquee("publish --working --published")

    land(0, 90.0, pull_id=3)
    marquee(REFRESH_COMMAND, "--date", day(0))
    tracker_df = published.dated(TRENDING_TRACKER).read()
    assert values(tracker_df, "snapshot_date", "popularity_change") == [
        (day(0), 0.0),
        (day(1), -30.0),
    ]


def test_rerun_in_new_working_dir_restores_only_adjacent_dates(
    spark, land, marquee, working, published
):
    archive_df = history(
        spark, make_title_history(1, [1.0, 10.0, 40.0, 60.0, 2.0], start=-2)
    )
    published.dated(SNAPSHOT).merge(archive_df)
    build_metrics(published, archive_df, published.dated(SNAPSHOT).dates())
    land(0, 90.0)
    marquee(REFRESH_COMMAND, "--date", day(0), "--restore", "nearby")
    assert working.dated(SNAPSHOT).dates() == [day(-1), day(0), day(1)]
    changes = values(
        published.dated(TRENDING_TRACKER).read(), "snapshot_date", "popularity_change"
    )
    assert [change for _, change in changes] == [0.0, 9.0, 80.0, -30.0, -58.0]


def test_stop_after_publishes_no_metrics_and_restores_previous_day_from_archive(
    spark, land, marquee, working, published
):
    published.dated(SNAPSHOT).merge(
        history(spark, make_title_history(1, [10.0], start=-1))
    )
    land(0, 40.0)
    marquee(REFRESH_COMMAND, "--date", day(0), "--stop-after", "trending_tracker")
    assert values(working.dated(TRENDING_TRACKER).read(), "popularity_change") == [30.0]
    assert working.dated(schemas.CONTENT_VELOCITY).dates() == []
    assert [published.dated(spec).dates() for spec in METRIC_TABLES] == [[]] * 5
    assert published.dated(SNAPSHOT).dates() == [day(-1), day(0)]


def test_publish_keeps_partition_deleted_from_working_table(spark, working, published):
    working.dated(SNAPSHOT).merge(history(spark, make_title_history(1, [1.0, 2.0])))
    publish(working, published, [SNAPSHOT])
    working.dated(SNAPSHOT).replace(
        history(spark, make_title_history(2, [3.0])), [day(0), day(1)]
    )
    for _ in range(2):
        assert publish(working, published, [SNAPSHOT])[SNAPSHOT.name].rows == 1
    assert values(published.dated(SNAPSHOT).read(), "snapshot_date", "tmdb_id") == [
        (day(0), 2),
        (day(1), 1),
    ]


def test_interrupted_backfill_completes_on_retry(spark, working, monkeypatch):
    history_df = history(
        spark,
        make_title_history(1, [10.0, ..., 30.0, ..., 50.0])
        + make_title_history(2, [5.0, ..., 5.0]),
    )
    working.dated(SNAPSHOT).merge(history_df)
    build_metrics(working, history_df, working.dated(SNAPSHOT).dates())
    unaffected_files = sorted(
        working.dated(TRENDING_TRACKER).read([day(0), day(4)]).inputFiles()
    )
    logs = make_raw_logs(
        spark,
        [
            make_trending_record(1, at(1), popularity=20.0),
            make_trending_record(7, at(2)),
            make_trending_record(7, at(9)),
        ],
    )

    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up"):
        fail_writes_to(patch, working.dated(schemas.CONTENT_VELOCITY).path)
        backfill_gaps(working, logs)
    assert backfill_gaps(working, logs) == BackfillResult(
        filled=(day(1),), unfilled=(day(3),)
    )

    assert values(working.dated(SNAPSHOT).read(), "popularity") == [
        5.0,
        5.0,
        10.0,
        20.0,
        30.0,
        50.0,
    ]
    assert_metrics_match_snapshots(working)
    assert (
        sorted(working.dated(TRENDING_TRACKER).read([day(0), day(4)]).inputFiles())
        == unaffected_files
    )


def test_archive_can_be_restored_and_scored(spark, marquee, tmp_path):
    history(spark, make_title_history(1, [1.0, ..., 2.0])).write.parquet(
        str(tmp_path / "archive")
    )
    assert json.loads(marquee("restore --archive --working"))["rows"] == 2
    score_report = json.loads(
        marquee("score --working", "--first", day(0), "--last", day(2))
    )
    assert score_report["trending_tracker"]["dates"] == [str(day(0)), str(day(2))]
    assert json.loads(marquee("backfill --working")) == {
        "filled": [],
        "unfilled": [str(day(1))],
    }


def test_stream_processes_available_input_and_stops(marquee, working, tmp_path):
    write_parquet(
        tmp_path / "inbox" / "trending_log" / "first.parquet",
        schemas.TRENDING_LOG,
        [make_trending_record(1)],
    )
    marquee("stream --inbox --working", "tracker")
    assert values(working.dated(LIVE_TRACKER).read(), "tmdb_id", "trend_direction") == [
        (1, "new")
    ]


def test_queries_can_be_listed_and_run(spark, marquee, sample_dir, tmp_path):
    assert "chart_turnover: Debuts" in marquee("queries")
    marquee("query --output", "refresh_status", "--data", sample_dir)
    assert spark.read.parquet(str(tmp_path / "output")).first().date_count > 0


def test_malformed_lines_are_quarantined_and_valid_rows_published(
    land, marquee, working, published, tmp_path
):
    land(0, 40.0)
    # Simulate the partial output of a fetcher that crashed mid-write.
    malformed_lines = [
        '{"pull_id": 2, "pulled_at": "2024-01-15T07:00:00", "body": "{\\"res',
        '{"pull_id": 3}',
    ]
    (tmp_path / f"landing/feed_pages/day={day(0)}/crashed.json").write_text(
        "\n\n".join(malformed_lines)
    )
    marquee(REFRESH_COMMAND, "--date", day(0))
    assert values(
        published.dated(TRENDING_TRACKER).read(), "tmdb_id", "popularity"
    ) == [(1, 40.0)]
    assert values(working.dated(schemas.MALFORMED_LINES).read()) == [
        (day(0), "feed_pages", malformed_lines[0], "unparsable_line"),
        (day(0), "feed_pages", malformed_lines[1], "no_stamp"),
    ]
