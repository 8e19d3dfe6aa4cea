"""Tests for behaviour of individual steps that the order-insensitive SQL comparison does not cover."""

from marquee.plans.queries import export_silver
from marquee.schemas import TITLE_HISTORY
from marquee.steps import conforming, reporting
from tests.rows import day, title
from tests.support import assert_same_rows, write_parquet


def make_data_dir(tmp_path, rows):
    write_parquet(f"{tmp_path}/title_history.parquet", TITLE_HISTORY, rows)
    return str(tmp_path)


def test_genres_are_sorted_by_date_then_rating_desc_nulls_last(spark, tmp_path):
    genre_ratings = {"Amateur": None, "Drama": 6.0, "Western": 9.0, "Comedy": 6.0}
    rows = [
        title(
            tmdb_id,
            offset,
            genres="|".join([genre] * 3),
            imdb_rating=rating,
            imdb_vote_count=rating and 10,
        )
        for offset in (1, 0)
        for tmdb_id, (genre, rating) in enumerate(genre_ratings.items())
    ]
    result = reporting.sort_by_metric(spark, make_data_dir(tmp_path, rows)).collect()
    expected = [
        (day(offset), genre)
        for offset in (0, 1)
        for genre in ("Western", "Comedy", "Drama", "Amateur")
    ]
    assert [(row.snapshot_date, row.genre) for row in result] == expected


def test_decades_are_sorted_by_date_desc_then_decade_asc(spark, tmp_path):
    rows = [
        title(year, offset, release_year=year)
        for offset in (0, 1)
        for year in (1995, 2021, 1962)
    ]
    result = reporting.sort_by_time(spark, make_data_dir(tmp_path, rows)).collect()
    expected = [
        (day(offset), decade) for offset in (1, 0) for decade in (1960, 1990, 2020)
    ]
    assert [(row.snapshot_date, row.release_decade) for row in result] == expected


def test_merge_snapshots_preview_matches_published_output(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    published_df = export_silver(spark, data_dir)
    assert_same_rows(
        conforming.merge_snapshots(spark, data_dir)
        .select(published_df.columns)
        .collect(),
        published_df.collect(),
    )
