"""Tests for merging current ratings and linking feed titles to the catalog."""

import re

import pytest

from marquee.catalog import linking, queries, ratings
from marquee.catalog.sql import RATED_CATALOG as RATED_CATALOG_SQL
from marquee.schemas import CURRENT_RATINGS, RATED_CATALOG, RATINGS_LOG
from tests.rows import at, history, rating, title
from tests.support import connect_duckdb, edit_distance, make_df, values

RATING_BATCHES = [
    [
        rating("tt1", 6.0, 10, at(0)),
        rating("tt2", 5.0, 10, at(0)),
        rating(None, 1.0, 1, at(0)),
    ],
    [
        rating("tt1", 7.0, 20, at(1)),
        rating("tt3", 9.0, None, at(1)),
        rating("tt3", 2.0, 1, at(1)),
    ],
    [rating("tt1", None, None, at(2))],
]
EXPECTED_MERGED_ROWS = [
    ("tt1", None, None, at(2), at(0)),
    ("tt2", 5.0, 10, at(0), at(0)),
    ("tt3", 2.0, 1, at(1), at(1)),
]


@pytest.fixture
def current(working):
    return working.versioned(CURRENT_RATINGS)


def test_merge_is_order_independent_and_idempotent(spark, current):
    for index in (2, 0, 1, 0):
        ratings.merge_load(current, make_df(spark, RATINGS_LOG, RATING_BATCHES[index]))
    assert values(current.read()) == EXPECTED_MERGED_ROWS


def test_merge_resumes_and_reprocesses_loads_with_new_rows(spark, current):
    assert (
        ratings.merge_pending_loads(
            current,
            make_df(spark, RATINGS_LOG, RATING_BATCHES[0] + RATING_BATCHES[1][:1]),
        )
        == 2
    )
    full_log_df = make_df(spark, RATINGS_LOG, sum(RATING_BATCHES, []))
    assert ratings.merge_pending_loads(current, full_log_df) == 2
    assert ratings.merge_pending_loads(current, full_log_df) == 0
    assert values(current.read()) == EXPECTED_MERGED_ROWS


def test_backlog_is_merged_one_load_at_a_time_and_resumes_after_failure(
    spark, current, monkeypatch
):
    backlog_df = make_df(
        spark,
        RATINGS_LOG,
        [rating("tt1", 5.0, votes, at(0, votes)) for votes in range(20)],
    ).coalesce(1)
    merge_calls = []

    def flaky_merge(_table, load_df):
        merge_calls.append(values(load_df, "num_votes"))
        if len(merge_calls) == 18:
            raise OSError("made-up failure")

    monkeypatch.setattr(ratings, "merge_load", flaky_merge)
    with pytest.raises(OSError):
        ratings.merge_pending_loads(current, backlog_df)
    assert ratings.merge_pending_loads(current, backlog_df) == 3
    assert merge_calls == [[votes] for votes in (*range(18), 17, 18, 19)]


def test_matches_are_ranked_by_edit_distance_then_year_gap_then_id(spark):
    entries = [
        ("tt1", "movie", "The Long Nights", None, 2020),
        ("tt3", "tvMovie", "Other", "the long night", 2021),
        ("tt2", "movie", "The Long Night", "", 2019),
        ("tt4", "tvSeries", "The Long Night", None, 2020),
        ("tt5", "movie", "Cafe", "Cafes", 2020),
        ("tt6", "movie", "", None, 2020),
    ]
    columns = ("tconst", "title_type", "primary_title", "original_title", "start_year")
    catalog_df = make_df(
        spark, RATED_CATALOG, [dict(zip(columns, entry)) for entry in entries]
    )
    raw_title = "  THE long   Night"
    titles = [
        title(1, title=raw_title),
        title(2, title=raw_title, media_type="tv", imdb_id=""),
        title(3, title=raw_title, release_year=2023),
        title(4, title=raw_title, media_type="person"),
        title(5, -1, title=raw_title, imdb_id="tt9"),
        title(5, title=raw_title),
        title(6, title="Café"),
        title(7, title="Cafés"),
        title(8, title=" "),
    ]
    matches_df = linking.match_by_name(history(spark, titles), catalog_df).drop(
        "imdb_rating"
    )
    assert values(matches_df) == [(1, "tt2", 0, 1), (2, "tt4", 0, 0), (7, "tt5", 1, 0)]


def test_sample_matches_equal_brute_force_comparison(spark, sample_dir):
    def normalize_name(name):
        return re.sub(" +", " ", (name or "").lower().strip(" "))

    candidates = connect_duckdb(sample_dir).sql(f"""
        SELECT tmdb_id, title, unnest([primary_title, original_title]), abs(start_year - release_year) AS gap,
               tconst, entry.imdb_rating
        FROM (
            FROM title_history WINDOW life AS (PARTITION BY tmdb_id)
            QUALIFY snapshot_date = max(snapshot_date) OVER life AND count(nullif(imdb_id, '')) OVER life = 0
        ) JOIN ({RATED_CATALOG_SQL}) AS entry ON media_type = if(title_type ILIKE '%movie', 'movie', 'tv')
        WHERE gap <= 1
    """)
    best_matches = {}
    for (
        tmdb_id,
        feed_name,
        catalog_name,
        year_gap,
        tconst,
        imdb_rating,
    ) in candidates.fetchall():
        feed_name = normalize_name(feed_name)
        catalog_name = normalize_name(catalog_name)
        if feed_name and catalog_name and abs(len(feed_name) - len(catalog_name)) <= 2:
            candidate = (
                edit_distance(feed_name, catalog_name),
                year_gap,
                tconst,
                imdb_rating,
            )
            if candidate[0] <= min(2, len(feed_name) / 5):
                best_matches[tmdb_id] = min(
                    candidate, best_matches.get(tmdb_id, candidate)
                )
    matches_df = queries.match_unlinked_titles(spark, sample_dir)
    assert best_matches
    assert values(
        matches_df, "tmdb_id", "distance", "year_gap", "tconst", "imdb_rating"
    ) == [
        (tmdb_id, *best_match) for tmdb_id, best_match in sorted(best_matches.items())
    ]
