"""Tests for the five metrics and the jobs that write them."""

import pytest

from marquee.metrics import jobs, movement, scorecards
from marquee.operators.keys import KeyViolationError
from marquee.schemas import METRIC_TABLES
from tests.rows import make_title_history, day, history, title
from tests.support import assert_same_rows, values


def test_tracker_compares_against_previous_calendar_day_only(spark):
    popularity_by_id = {
        1: [..., 40.0, 60.0],
        2: [..., ..., 5.0],
        3: [9.0, ..., 5.0],
        4: [9.0, None, 5.0],
        5: [..., 9.0, None],
    }
    history_df = history(
        spark,
        [
            row
            for tmdb_id, series in popularity_by_id.items()
            for row in make_title_history(tmdb_id, series)
        ],
    )
    tracker_df = jobs.TRACKER.rows_on(history_df, [day(2)])
    assert values(tracker_df, "tmdb_id", "trend_direction", "popularity_change") == [
        (1, "rising", 20.0),
        (2, "new", 0.0),
        (3, "new", 0.0),
        (4, "new", 0.0),
        (5, "stable", 0.0),
    ]


def test_velocity_scales_daily_changes_from_0_to_100(spark):
    rows = [
        row
        for change in (0, 9, 10, 11, 18, 20)
        for row in make_title_history(change, [60.0 - change, 60.0])
    ]
    velocity_df = movement.content_velocity(history(spark, rows))
    labels = ["fading", "fading", "steady", "climbing", "breakout", "breakout"]
    second_day = [
        (day(1), score, label) for score, label in zip([0, 45, 50, 55, 90, 100], labels)
    ]
    first_day = [(day(0), 50, "steady")] * 6
    assert (
        values(velocity_df, "snapshot_date", "velocity_score", "velocity_label")
        == first_day + second_day
    )


def test_smallest_drop_is_labelled_climbing_when_all_titles_decline(spark):
    history_df = history(
        spark, make_title_history(1, [30.0, 20.0]) + make_title_history(2, [21.0, 20.0])
    )
    labels = values(
        jobs.VELOCITY.rows_on(history_df, [day(1)]), "tmdb_id", "velocity_label"
    )
    assert labels == [(1, "fading"), (2, "climbing")]


def test_genre_ratings_are_weighted_by_votes(spark):
    ratings_by_genre = {
        "Action": [(6.0, 1000), (9.0, 9000), (8.0, 1000)],
        "Half rated": [(8.0, 100), (None, 100), (6.0, None)],
        "No votes": [(8.0, 0), (7.0, None), (None, None)],
        "Too few": [(8.0, 1), (8.0, 1)],
        "Twice| Twice": [(5.0, 1), (7.0, 1)],
    }
    flattened = [
        (genres, *rating_votes)
        for genres, ratings in ratings_by_genre.items()
        for rating_votes in ratings
    ]
    rows = [
        title(n, genres=g, imdb_rating=r, imdb_vote_count=v)
        for n, (g, r, v) in enumerate(flattened)
    ]
    genres_df = scorecards.genre_performance(history(spark, rows))
    assert values(genres_df, "genre", "title_count", "weighted_imdb_rating") == [
        ("Action", 3, pytest.approx(95_000 / 11_000)),
        ("Half rated", 3, 4.0),
        ("No votes", 3, None),
        ("Twice", 4, 6.0),
    ]


def test_network_scorecard_excludes_movies(spark):
    ratings = [("tv", 8.5), ("tv", 7.5), ("tv", 9.0), ("movie", 6.0)]
    rows = [
        title(n, media_type=media_type, networks="North", imdb_rating=r)
        for n, (media_type, r) in enumerate(ratings)
    ]
    networks_df = scorecards.network_scorecard(history(spark, rows))
    assert values(networks_df, "title_count", "avg_imdb_rating") == [
        (3, pytest.approx(25 / 3))
    ]


def test_catalog_groups_valid_years_by_decade_and_rejects_null_media_type(
    spark, working
):
    years = [
        (1949, 1.0),
        (1950, 2.0),
        (1995, 10.0),
        (1998, 20.0),
        (2025, 80.0),
        (2026, 1.0),
        (None, 1.0),
    ]
    rows = [
        title(n, release_year=year, popularity=popularity)
        for n, (year, popularity) in enumerate(years)
    ]
    history_df = history(spark, [*rows, title(50, media_type=None)])
    assert jobs.build_metric(working, jobs.CATALOG, history_df, [day()]).rejected == 1
    table = working.dated(jobs.CATALOG.table)
    stored_rows = values(
        table.read(), "release_decade", "title_count", "avg_popularity"
    )
    assert stored_rows == [(1950, 1, 2.0), (1990, 2, 15.0), (2020, 1, 80.0)]


def test_build_metrics_reports_row_counts_and_empty_result_clears_partition(
    spark, working
):
    shows_df = history(
        spark, [title(n, media_type="tv", networks="North") for n in range(3)]
    )
    jobs.build_metrics(working, shows_df, [day()])
    movies_df = history(spark, [title(n, genres="Action") for n in range(5)])
    report = jobs.build_metrics(working, movies_df, [day()])
    assert [report[spec.name].rows for spec in METRIC_TABLES] == [5, 1, 0, 5, 1]
    assert [working.dated(spec).read().count() for spec in METRIC_TABLES] == [
        5,
        1,
        0,
        5,
        1,
    ]


def test_date_range_build_matches_single_date_builds(spark, working, published):
    fields = {"media_type": "tv", "genres": "Drama", "networks": "North"}
    history_df = history(
        spark,
        [
            row
            for n in range(4)
            for row in make_title_history(n, [10.0 + n, 20.0 * n], **fields)
        ],
    )
    jobs.build_metrics(working, history_df, [day(0), day(1)])
    for offset in (1, 0):
        jobs.build_metrics(published, history_df, [day(offset)])
    for spec in METRIC_TABLES:
        assert_same_rows(
            working.dated(spec).read().collect(), published.dated(spec).read().collect()
        )


def test_duplicate_key_raises_and_writes_no_metrics(spark, working):
    with pytest.raises(KeyViolationError):
        jobs.build_metrics(
            working, history(spark, [title(1, genres="Drama")] * 3), [day()]
        )
    assert [working.dated(spec).dates() for spec in METRIC_TABLES] == [[]] * 5


def test_null_snapshot_date_raises_and_writes_no_metrics(spark, working):
    history_df = history(spark, [title(1), title(2, snapshot_date=None)])
    with pytest.raises(KeyViolationError):
        jobs.build_metrics(working, history_df, [day()])
    with pytest.raises(KeyViolationError):
        jobs.build_metric(working, jobs.VELOCITY, history_df, [day()])
    assert not any(working.dated(spec).dates() for spec in METRIC_TABLES)
