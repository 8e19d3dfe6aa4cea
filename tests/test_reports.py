"""Tests for report row limits, tie-breaking and date filtering."""

import pytest

from marquee.metrics.jobs import build_metrics
from marquee.operators.calendar import collect_dates
from marquee.reports import boards, queries
from marquee.reports.published import REPORTS, build_published_report
from marquee.schemas import CONTENT_VELOCITY, GENRE_PERFORMANCE, NETWORK_SCORECARD
from marquee.sources.datasets import read_history
from tests.rows import make_title_history, day, history
from tests.support import assert_same_rows, make_df, values


def make_velocity_df(spark, labels):
    """Build a velocity DataFrame with one row per label, in descending score order."""
    rows = (
        {
            "snapshot_date": day(),
            "tmdb_id": rank,
            "velocity_score": 100.0 - rank,
            "velocity_label": label,
        }
        for rank, label in enumerate(labels, 1)
    )
    return make_df(spark, CONTENT_VELOCITY, rows)


def test_fading_titles_returns_lowest_ranked_within_pool(spark):
    velocity_df = make_velocity_df(spark, ["steady"] * 30 + ["fading"] * 30)
    assert values(boards.fading_titles(velocity_df), "rank", "tmdb_id") == list(
        enumerate(range(41, 51), 1)
    )
    assert values(boards.fading_titles(velocity_df, pool=60), "tmdb_id") == list(
        range(51, 61)
    )
    assert boards.fading_titles(velocity_df, pool=30).collect() == []


def test_breakout_and_climbing_titles_are_ranked_together(spark):
    velocity_df = make_velocity_df(
        spark, ["climbing", "breakout", "steady", "steady", "climbing"]
    )
    assert values(boards.breakout_titles(velocity_df), "rank", "tmdb_id") == [
        (1, 1),
        (2, 2),
        (3, 5),
    ]
    counts = values(
        boards.velocity_label_counts(velocity_df),
        "rank",
        "velocity_label",
        "title_count",
    )
    assert counts == [(1, "climbing", 2), (2, "steady", 2), (3, "breakout", 1)]


def test_ranking_ignores_float_noise_and_only_networks_keep_null_ratings(spark):
    ratings = {"A": None, "B": 7.0, "C": 7.0 + 1e-12, "D": 8.0}
    rows = [
        dict(
            snapshot_date=day(),
            genre=name,
            network=name,
            weighted_imdb_rating=r,
            avg_imdb_rating=r,
        )
        for name, r in ratings.items()
    ]
    genres_df = boards.top_genres(make_df(spark, GENRE_PERFORMANCE, rows))
    networks_df = boards.top_networks(make_df(spark, NETWORK_SCORECARD, rows))
    assert values(genres_df, "rank", "genre") == list(enumerate("DBC", 1))
    assert values(networks_df, "rank", "network") == list(enumerate("DBCA", 1))


def test_popularity_trend_matches_titles_by_name_over_latest_snapshots(spark):
    rows = [
        *make_title_history(1, [9.0, 9.0, ..., 9.0], title="Lumen"),
        *make_title_history(2, [..., None], title="Lumen"),
        *make_title_history(3, [..., 99.0, ..., 1.0], title="lumen"),
    ]
    trend_df = boards.popularity_trend(history(spark, rows), leaders=1, snapshots=2)
    assert values(trend_df, "snapshot_date", "tmdb_id") == [
        (day(1), 1),
        (day(1), 2),
        (day(3), 1),
    ]
    assert boards.popularity_trend(history(spark, rows[:1])).collect() == []


def test_reports_return_no_data_when_nothing_is_published(spark, published):
    assert values(build_published_report(published, "refresh_status")) == [(None, 0)]
    assert values(queries.refresh_status(spark, published.path)) == [(None, 0)]
    assert build_published_report(published, "top_trending", day()).collect() == []


def test_published_reports_match_archive_queries_for_single_date(
    spark, published, sample_dir
):
    archive_df = read_history(spark, sample_dir)
    dates = collect_dates(archive_df)[2:4]
    build_metrics(published, archive_df, dates)
    for name in (name for name, report in REPORTS.items() if report.by_date):
        expected = getattr(queries, name)(spark, sample_dir, dates[1]).collect()
        assert {row.snapshot_date for row in expected} <= {dates[1]}
        assert_same_rows(
            build_published_report(published, name, dates[1]).collect(), expected
        )


@pytest.mark.parametrize("report", [queries.top_trending, queries.top_velocity])
def test_single_date_report_matches_filtered_full_report(spark, sample_dir, report):
    all_rows = report(spark, sample_dir).collect()
    latest_date = max(row.snapshot_date for row in all_rows)
    expected = [row for row in all_rows if row.snapshot_date == latest_date]
    assert_same_rows(report(spark, sample_dir, latest_date).collect(), expected)
