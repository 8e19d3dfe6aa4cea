"""DuckDB reference queries for the streaming jobs. Tests compare each job's final table with its query result."""

from marquee.ingest.sql import INGEST_TRENDING_FEED
from marquee.metrics.sql import GENRE_PERFORMANCE, MOVEMENT, over
from marquee.snapshot.sql import SILVER_TITLES, latest_per_day_sql

STREAM_INGEST_TRENDING_FEED = INGEST_TRENDING_FEED

STREAM_SILVER_TITLES = SILVER_TITLES

STREAM_GENRE_PERFORMANCE = GENRE_PERFORMANCE

STREAM_TRENDING_TRACKER = f"""
WITH sighted AS (SELECT * FROM ({latest_per_day_sql("trending_log")}) WHERE title IS NOT NULL)
SELECT snapshot_date, tmdb_id, title, media_type, popularity, popularity_change, trend_direction,
       velocity_score, velocity_label
FROM ({over("sighted", MOVEMENT)})
"""

STREAM_HOURLY_FEED_HEALTH = """
SELECT date_trunc('hour', ingested_at) AS hour_start, count(*) AS sightings,
       count(*) - count(nullif(tmdb_id, 0)) AS no_id, count(*) - count(title) AS no_title,
       count(*) - count(popularity) AS no_popularity, max(popularity) AS max_popularity
FROM (SELECT DISTINCT ON (ingested_at, raw_json) * FROM trending_log)
GROUP BY ALL
"""

STREAM_ENRICHED_SIGHTINGS = """
SELECT ingested_at, media_type, tmdb_id, title, popularity, imdb_id, runtime, revenue
FROM (SELECT DISTINCT ON (ingested_at, raw_json) * FROM trending_log)
JOIN (SELECT DISTINCT ON (ingested_at, raw_json) * FROM details_log) USING (ingested_at, media_type, tmdb_id)
"""

STREAM_TITLE_SESSIONS = """
WITH moment AS (
    SELECT tmdb_id, ingested_at, count(*) AS seen, max(popularity) AS popularity,
           epoch_us(ingested_at)
           - lag(epoch_us(ingested_at)) OVER (PARTITION BY tmdb_id ORDER BY ingested_at) AS silence
    FROM trending_log WHERE tmdb_id <> 0 GROUP BY tmdb_id, ingested_at
), numbered AS (
    SELECT *, sum(if(silence > 86400e6, 1, 0)) OVER (PARTITION BY tmdb_id ORDER BY ingested_at) AS spell
    FROM moment
)
SELECT tmdb_id, min(ingested_at) AS first_seen_at, max(ingested_at) AS last_seen_at,
       CAST(sum(seen) AS BIGINT) AS sightings, max(popularity) AS peak_popularity
FROM numbered GROUP BY tmdb_id, spell
"""
