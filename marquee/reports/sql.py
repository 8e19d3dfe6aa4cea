"""DuckDB reference SQL for the reports. Tests compare each report with its SQL."""

from marquee.metrics.sql import (
    CATALOG_ENGAGEMENT,
    CONTENT_VELOCITY,
    GENRE_PERFORMANCE,
    NETWORK_SCORECARD,
    TRENDING_TRACKER,
)


def daily_rank(order_by: str) -> str:
    """Return a SQL expression for the 1-based row number within each snapshot date, sorted by `order_by`."""
    return f"CAST(row_number() OVER (PARTITION BY snapshot_date ORDER BY {order_by}) AS INTEGER)"


POPULARITY_RANK = daily_rank("popularity DESC NULLS LAST, tmdb_id")

TREND_SYMBOL = """
CASE trend_direction WHEN 'rising' THEN '↑' WHEN 'falling' THEN '↓' WHEN 'stable' THEN '→' ELSE '★' END
"""

REFRESH_STATUS = """
SELECT max(snapshot_date) AS latest_date, count(DISTINCT snapshot_date) AS date_count FROM title_history
"""

AVAILABLE_DATES = """
SELECT DISTINCT snapshot_date, CAST(dense_rank() OVER (ORDER BY snapshot_date DESC) AS INTEGER) AS rank
FROM title_history
"""

TOP_TRENDING = f"""
SELECT snapshot_date, {POPULARITY_RANK} AS rank, tmdb_id, {TREND_SYMBOL} AS direction,
       title, media_type, popularity, popularity_change
FROM ({TRENDING_TRACKER}) QUALIFY rank <= 20
"""

TOP_TITLE_NAME_MATCHES = """
SELECT snapshot_date, tmdb_id, title, popularity FROM title_history
WHERE title IN (
    SELECT title FROM title_history WHERE snapshot_date = (SELECT max(snapshot_date) FROM title_history)
    ORDER BY popularity DESC NULLS LAST, tmdb_id LIMIT 5
)
"""

POPULARITY_TREND = f"""
SELECT * FROM ({TOP_TITLE_NAME_MATCHES})
WHERE snapshot_date IN (SELECT snapshot_date FROM ({AVAILABLE_DATES}) WHERE rank <= 7)
  AND (SELECT date_count FROM ({REFRESH_STATUS})) >= 2
"""

TOP_VELOCITY = f"""
SELECT snapshot_date, {daily_rank("velocity_score DESC, tmdb_id")} AS rank, * EXCLUDE (snapshot_date)
FROM ({CONTENT_VELOCITY}) QUALIFY rank <= 50
"""

BREAKOUT_TITLES = f"""
SELECT snapshot_date, {daily_rank("pool.rank")} AS rank, tmdb_id, title, velocity_score, velocity_label
FROM ({TOP_VELOCITY}) AS pool
WHERE velocity_label IN ('breakout', 'climbing') QUALIFY {daily_rank("pool.rank")} <= 10
"""

FADING_TITLES = f"""
SELECT snapshot_date, {daily_rank("weakest.rank")} AS rank, tmdb_id, title, velocity_score
FROM (
    SELECT * FROM ({TOP_VELOCITY}) WHERE velocity_label = 'fading' QUALIFY {daily_rank("rank DESC")} <= 10
) AS weakest
"""

VELOCITY_LABEL_COUNTS = f"""
SELECT *, {daily_rank("title_count DESC, velocity_label")} AS rank
FROM (SELECT snapshot_date, velocity_label, count(*) AS title_count FROM ({TOP_VELOCITY}) GROUP BY ALL)
"""

TOP_GENRES = f"""
SELECT snapshot_date, {daily_rank("round(weighted_imdb_rating, 9) DESC, genre")} AS rank,
       genre, weighted_imdb_rating
FROM ({GENRE_PERFORMANCE}) WHERE weighted_imdb_rating IS NOT NULL QUALIFY rank <= 15
"""

GENRE_RATING_VS_POPULARITY = f"""
SELECT snapshot_date, genre, avg_popularity, weighted_imdb_rating, title_count
FROM ({GENRE_PERFORMANCE}) WHERE weighted_imdb_rating IS NOT NULL
"""

TOP_NETWORKS = f"""
SELECT snapshot_date, {daily_rank("round(avg_imdb_rating, 9) DESC NULLS LAST, network")} AS rank,
       * EXCLUDE (snapshot_date)
FROM ({NETWORK_SCORECARD}) QUALIFY rank <= 25
"""

NETWORK_RATING_VS_POPULARITY = f"""
SELECT snapshot_date, network, avg_popularity, avg_imdb_rating, title_count
FROM ({TOP_NETWORKS}) WHERE avg_imdb_rating IS NOT NULL
"""

DECADE_POPULARITY = f"""
SELECT snapshot_date, release_decade || 's' AS decade, media_type,
       CAST(dense_rank() OVER (PARTITION BY snapshot_date ORDER BY release_decade) AS INTEGER) AS decade_no,
       avg_popularity
FROM ({CATALOG_ENGAGEMENT})
"""

DECADE_RATING = f"""
SELECT snapshot_date, release_decade || 's' AS decade, media_type, avg_imdb_rating
FROM ({CATALOG_ENGAGEMENT}) WHERE avg_imdb_rating IS NOT NULL
"""
