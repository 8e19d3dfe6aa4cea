"""DuckDB SQL reference implementations of the metric jobs. The tests compare each job with its reference query."""


def over(snapshot_table: str, query: str) -> str:
    """Rewrite `query` to read from `snapshot_table` instead of `title_history`."""
    return query.replace("title_history", snapshot_table)


def split_names(column: str, separator: str = "|") -> str:
    """Return a SQL expression that splits a delimited column into a list of trimmed, non-empty names."""
    return f"[trim(part, ' ') FOR part IN string_split({column}, '{separator}') IF trim(part, ' ') <> '']"


DAY_OVER_DAY = """
SELECT *, coalesce(popularity - previous_popularity, 0) AS popularity_change
FROM (
    SELECT *, max(popularity) OVER (
        PARTITION BY tmdb_id ORDER BY snapshot_date
        RANGE BETWEEN INTERVAL 1 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING) AS previous_popularity
    FROM title_history
)
"""

CHANGE_BOUNDS = f"""
SELECT *, min(popularity_change) OVER day AS lowest_change, max(popularity_change) OVER day AS highest_change
FROM ({DAY_OVER_DAY})
WINDOW day AS (PARTITION BY snapshot_date)
"""

MOVEMENT = f"""
SELECT *,
       if(previous_popularity IS NULL, 'new',
          if(popularity > previous_popularity * 1.05::DOUBLE, 'rising',
             if(popularity < previous_popularity * 0.95::DOUBLE, 'falling', 'stable'))) AS trend_direction,
       if(highest_change > lowest_change,
          100 * (popularity_change - lowest_change) / (highest_change - lowest_change), 50) AS velocity_score,
       if(velocity_score >= 55,
          if(velocity_score >= 90 AND popularity > 50, 'breakout', 'climbing'),
          if(velocity_score > 45, 'steady', 'fading')) AS velocity_label
FROM ({CHANGE_BOUNDS})
"""

TRENDING_TRACKER = f"""
SELECT snapshot_date, tmdb_id, title, media_type, popularity, popularity_change, trend_direction
FROM ({MOVEMENT})
"""

CONTENT_VELOCITY = f"""
SELECT snapshot_date, tmdb_id, title, media_type, velocity_score, velocity_label FROM ({MOVEMENT})
"""

VOTE_WEIGHTED_RATING = """
coalesce(sum(imdb_rating * imdb_vote_count), 0) / nullif(greatest(sum(imdb_vote_count), 0), 0)
"""

EXPLODED_GENRES = (
    f"SELECT *, unnest({split_names('genres')}) AS genre FROM title_history"
)

EXPLODED_NETWORKS = (
    f"SELECT *, unnest({split_names('networks')}) AS network FROM title_history"
)

GENRE_PERFORMANCE = f"""
SELECT snapshot_date, genre, count(*) AS title_count, {VOTE_WEIGHTED_RATING} AS weighted_imdb_rating,
       avg(popularity) AS avg_popularity
FROM ({EXPLODED_GENRES}) GROUP BY ALL HAVING title_count >= 3
"""

NETWORK_SCORECARD = f"""
SELECT snapshot_date, network, count(*) AS title_count, avg(imdb_rating) AS avg_imdb_rating,
       avg(popularity) AS avg_popularity
FROM ({EXPLODED_NETWORKS}) WHERE media_type = 'tv' GROUP BY ALL HAVING title_count >= 3
"""

CATALOG_ENGAGEMENT = """
SELECT snapshot_date, release_year - release_year % 10 AS release_decade, media_type,
       count(*) AS title_count, avg(popularity) AS avg_popularity, avg(imdb_rating) AS avg_imdb_rating
FROM title_history WHERE media_type IS NOT NULL AND release_year BETWEEN 1950 AND 2025 GROUP BY ALL
"""

METRIC_VALUES = f"""
SELECT 'trending_tracker' AS metric, snapshot_date, popularity AS value FROM ({TRENDING_TRACKER})
UNION ALL SELECT 'genre_performance', snapshot_date, weighted_imdb_rating FROM ({GENRE_PERFORMANCE})
UNION ALL SELECT 'network_scorecard', snapshot_date, avg_imdb_rating FROM ({NETWORK_SCORECARD})
UNION ALL SELECT 'content_velocity', snapshot_date, velocity_score FROM ({CONTENT_VELOCITY})
UNION ALL SELECT 'catalog_engagement', snapshot_date, avg_popularity FROM ({CATALOG_ENGAGEMENT})
"""

GOLD_SUMMARY = f"""
SELECT snapshot_date, metric, coalesce(stored, 0) AS row_count
FROM (
    SELECT snapshot_date, unnest(['trending_tracker', 'genre_performance', 'network_scorecard',
                                  'content_velocity', 'catalog_engagement']) AS metric
    FROM (SELECT DISTINCT snapshot_date FROM title_history)
)
LEFT JOIN (SELECT snapshot_date, metric, count(*) AS stored FROM ({METRIC_VALUES}) GROUP BY ALL)
USING (snapshot_date, metric)
"""
