"""Example-based tests for trend analyses across snapshots."""

import pytest

from marquee.trends import charts, genres, lifecycles
from tests.rows import make_title_history, day, history, title
from tests.support import values


def test_streak_ends_only_when_title_is_missing_from_existing_snapshot(spark):
    history_df = history(
        spark,
        make_title_history(1, [5.0, ..., None, ..., 7.0])
        + make_title_history(2, [..., ..., ..., 1.0]),
    )
    assert values(lifecycles.find_streaks(history_df)) == [
        (1, day(0), day(2), 2, 5.0, False),
        (1, day(4), day(4), 1, 7.0, True),
        (2, day(3), day(3), 1, 1.0, False),
    ]


def test_popularity_half_life_is_measured_from_first_peak(spark):
    history_df = history(
        spark,
        make_title_history(1, [4.0, 80.0, 80.0, ..., 40.0])
        + make_title_history(2, [4.0])
        + make_title_history(3, [None]),
    )
    summary = values(
        lifecycles.summarize_lifecycles(history_df),
        "tmdb_id",
        "peak_date",
        "best_rank",
        "days_to_half",
    )
    assert summary == [(1, day(1), 1, 3), (2, day(0), 1, None), (3, None, None, None)]


def test_title_versions_ignore_missing_details_and_track_reverted_values(spark):
    daily_genres = ["A", "", None, "B", "A"]
    history_df = history(
        spark,
        [
            title(1, offset, genres=genre_names)
            for offset, genre_names in enumerate(daily_genres)
        ],
    )
    assert values(
        lifecycles.build_title_versions(history_df),
        "version_no",
        "genres",
        "valid_to",
        "snapshot_count",
    ) == [
        (1, "A", day(3), 3),
        (2, "B", day(4), 1),
        (3, "A", None, 1),
    ]


def test_spike_detection_skips_zero_variance_baseline(spark):
    history_df = history(
        spark,
        make_title_history(1, [0.1] * 5 + [9.0])
        + make_title_history(2, [1.0, 3.0, 1.0, 3.0, ..., 9.0]),
    )
    assert values(
        lifecycles.detect_spikes(history_df),
        "tmdb_id",
        "baseline_days",
        "baseline_mean",
    ) == [(2, 4, 2.0)]


def test_smoothing_decays_over_gaps_and_preserves_long_constant_series(spark):
    history_df = history(
        spark,
        make_title_history(1, [100.0, None, ..., 0.0])
        + make_title_history(2, [33.3] * 2_500),
    )
    smoothed_df = (
        lifecycles.smoothed(history_df).select("tmdb_id", "smoothed").distinct()
    )
    assert values(smoothed_df) == [(1, pytest.approx(34.3)), (1, 100.0), (2, 33.3)]


def test_turnover_compares_with_previous_available_snapshot(spark):
    history_df = history(
        spark,
        make_title_history(1, [1.0, ..., 1.0])
        + make_title_history(2, [1.0, ..., ..., 1.0]),
    )
    assert values(charts.compute_turnover(history_df)) == [
        (day(0), None, 2, 2, 0, 0, 0, None),
        (day(2), day(0), 1, 0, 1, 0, 1, 0.5),
        (day(3), day(2), 1, 0, 0, 1, 1, 1.0),
    ]


def test_previous_week_rank_is_exact_outside_top_n_and_with_ties(spark):
    last_week_rows = [title(tmdb_id, -1, popularity=5.0) for tmdb_id in range(1, 10)]
    chart_df = charts.build_weekly_chart(
        history(spark, [*last_week_rows, title(7), title(20)]), count=2
    )
    assert values(chart_df, "week_start", "rank", "tmdb_id", "previous_rank")[2:] == [
        (day(0), 1, 7, 7),
        (day(0), 2, 20, None),
    ]


def test_momentum_splits_title_popularity_across_genres(spark):
    history_df = history(
        spark,
        [title(1, 0, genres="A|B|B"), title(1, 7, genres="A"), title(1, 8, genres="B")],
    )
    assert values(genres.momentum(history_df)) == [
        (day(0), "A", 0.5, None, None),
        (day(0), "B", 0.5, None, None),
        (day(7), "A", 1.0, 0.5, 2.0),
        (day(8), "B", 1.0, 0.0, None),
    ]


def test_box_office_uses_latest_row_with_budget_and_revenue(spark):
    rows = [
        title(tmdb_id, genres="A", budget=10, revenue=revenue)
        for tmdb_id, revenue in enumerate([5, 10, 30, 900])
    ]
    box_office_df = genres.box_office(
        history(spark, [*rows, title(0, 1, genres="B", budget=10, revenue=0)])
    )
    assert values(box_office_df) == [("A", 4, 40, 945, 2.0, 0.5)]


def test_smoothing_matches_sequential_ewma_across_block_boundaries(spark):
    rows, expected = [], []
    for length in (1, 2, 32, 33, 34, 65, 200):
        offsets = [i + i // 3 for i in range(length)]
        ewma = 0.0
        for prev_offset, offset in zip([0, *offsets], offsets):
            popularity = float(offset * 37 % 101)
            ewma = popularity + 0.7 ** (offset - prev_offset) * (ewma - popularity)
            rows.append(title(length, offset, popularity=popularity))
            expected.append((length, day(offset), pytest.approx(ewma, rel=1e-12)))
    assert (
        values(
            lifecycles.smoothed(history(spark, rows)),
            "tmdb_id",
            "snapshot_date",
            "smoothed",
        )
        == expected
    )
