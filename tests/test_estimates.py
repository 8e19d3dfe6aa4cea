"""Tests comparing sketch-based approximate queries with exact results."""

import numpy as np
from pyspark.sql.functions import expr

from marquee.metrics.sql import EXPLODED_GENRES
from marquee.quality import volume
from marquee.quality.queries import (
    approx_most_sighted_titles,
    approx_popularity_quantiles,
)
from marquee.trends import genres
from marquee.trends.queries import approx_distinct_titles
from tests.rows import make_title_history, day, history, title
from tests.support import connect_duckdb, values


def test_distinct_title_estimates_are_within_five_percent(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    exact_counts = connect_duckdb(data_dir).sql(f"""
        SELECT DISTINCT snapshot_date, genre,
               count(DISTINCT tmdb_id) OVER (PARTITION BY genre, snapshot_date),
               count(DISTINCT tmdb_id) OVER (
                   PARTITION BY genre ORDER BY snapshot_date RANGE INTERVAL 6 DAYS PRECEDING)
        FROM ({EXPLODED_GENRES}) ORDER BY ALL
    """)
    for actual, expected in zip(
        values(approx_distinct_titles(spark, data_dir)),
        exact_counts.fetchall(),
        strict=True,
    ):
        assert actual[:2] == expected[:2]
        assert np.allclose(actual[2:], expected[2:], rtol=0.05, atol=0)


def test_rolling_window_spans_seven_calendar_days_and_counts_duplicates_once(spark):
    rows = [
        title(1, genres="A| A|"),
        *make_title_history(2, [1.0, 1.0], start=6, genres="A"),
        title(3, genres=None),
    ]
    estimates = values(genres.estimate_distinct_titles(history(spark, rows)))
    assert estimates == [(day(0), "A", 1, 1), (day(6), "A", 1, 2), (day(7), "A", 1, 1)]


def test_quantiles_are_observed_values_within_rank_error(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    groups = connect_duckdb(data_dir).sql("""
        SELECT CAST(ingested_at AS DATE), coalesce(media_type, 'unknown'), list(popularity)
        FROM trending_log WHERE popularity IS NOT NULL GROUP BY ALL ORDER BY 1, 2
    """)
    estimates = values(approx_popularity_quantiles(spark, data_dir))
    for actual, (*key, group_values) in zip(estimates, groups.fetchall(), strict=True):
        popularity = np.array(group_values)
        assert actual[:3] == (*key, len(group_values))
        for quantile, estimate in zip((0.25, 0.5, 0.75, 0.99), actual[3:], strict=True):
            assert estimate in group_values
            assert (
                (popularity < estimate).mean() - 0.005
                <= quantile
                <= (popularity <= estimate).mean() + 0.005
            )


def test_finds_heavy_hitters_in_sample_data(spark, sample_dir):
    counts = connect_duckdb(sample_dir).sql("""
        SELECT CAST(ingested_at AS DATE) AS day, tmdb_id, count(*), sum(count(*)) OVER (PARTITION BY day)
        FROM trending_log WHERE tmdb_id IS NOT NULL GROUP BY day, tmdb_id
    """)
    exact_counts = counts.fetchall()
    required, allowed = (
        {row for row in exact_counts if row[2] >= min_share * row[3]}
        for min_share in (0.01, 0.005)
    )
    assert required
    assert (
        required
        <= set(values(approx_most_sighted_titles(spark, sample_dir)))
        <= allowed
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    id_expr = "CASE WHEN id % 100 = 1 THEN -1 WHEN id % 250 = 2 THEN -2 WHEN id % 3 = 0 THEN -3 ELSE id END"
    df = spark.range(0, 600_000, numPartitions=6).select(
        expr(id_expr).alias("tmdb_id"),
        expr("TIMESTAMP_NTZ'2024-01-15'").alias("ingested_at"),
    )
    heavy_hitters = dict(values(volume.find_heavy_hitters(df), "tmdb_id", "sightings"))
    assert set(heavy_hitters) == {-1, -3}
    assert abs(heavy_hitters[-1] - 6_000) <= 600
