"""DuckDB reference queries for the pipeline runs. Tests compare each run's output with its reference query."""

from marquee.ingest.sql import (
    INGEST_RATINGS_DUMP,
    INGEST_TITLE_DETAILS,
    INGEST_TRENDING_FEED,
)
from marquee.metrics.sql import METRIC_VALUES, MOVEMENT, over
from marquee.snapshot.sql import (
    RATING_RECENCY_ORDER,
    SILVER_TITLES,
    YEAR_OF_RELEASE,
    latest_per_day_sql,
)

_FEED_POSITION_DESC = "pull_id DESC, record_no DESC"

_DAILY_RUNS = f"""
WITH run_days AS (
    SELECT DISTINCT CAST(pulled_at AS DATE) AS snapshot_date FROM feed_pages
), known_ratings AS (
    SELECT snapshot_date, tconst AS imdb_id, average_rating AS imdb_rating, num_votes AS imdb_vote_count
    FROM run_days JOIN ({INGEST_RATINGS_DUMP})
      ON CAST(ingested_at AS DATE) <= snapshot_date AND CAST(ingested_at AS DATE) IN (FROM run_days)
    QUALIFY row_number() OVER (PARTITION BY snapshot_date, tconst ORDER BY {RATING_RECENCY_ORDER}) = 1
), built AS MATERIALIZED (
    SELECT snapshot_date, tmdb_id, title, seen.media_type, {YEAR_OF_RELEASE} AS release_year, popularity,
           coalesce(genre_names, '') AS genres, coalesce(network_names, '') AS networks,
           imdb_rating, imdb_vote_count
    FROM ({latest_per_day_sql(f"({INGEST_TRENDING_FEED})", _FEED_POSITION_DESC)}) AS seen
    LEFT JOIN ({latest_per_day_sql(f"({INGEST_TITLE_DETAILS})", _FEED_POSITION_DESC)}) USING (snapshot_date, tmdb_id)
    LEFT JOIN known_ratings USING (snapshot_date, imdb_id)
    WHERE title IS NOT NULL
), working AS (
    FROM built UNION ALL BY NAME FROM title_history ANTI JOIN built USING (snapshot_date)
)
"""

DAILY_REFRESH = f"""
{_DAILY_RUNS}
SELECT snapshot_date, tmdb_id, title, media_type, genres, imdb_rating, popularity,
       popularity_change, trend_direction, velocity_score, velocity_label
FROM ({over("working", MOVEMENT)}) SEMI JOIN built USING (snapshot_date)
"""

RESUME_DAILY_REFRESH = f"""
{_DAILY_RUNS}
SELECT table_name, snapshot_date, count(*) AS row_count
FROM (
    SELECT 'silver_titles' AS table_name, snapshot_date FROM working
    UNION ALL
    SELECT metric, snapshot_date
    FROM ({over("working", METRIC_VALUES)}) SEMI JOIN built USING (snapshot_date)
)
GROUP BY ALL
"""

EXPORT_SILVER = f"""
WITH built AS ({SILVER_TITLES})
FROM built UNION ALL BY NAME FROM title_history ANTI JOIN built USING (snapshot_date)
"""

EXPORT_GOLD = f"""
WITH built AS MATERIALIZED ({SILVER_TITLES}), fresh AS ({over("built", METRIC_VALUES)})
SELECT metric, snapshot_date, origin, count(*) AS row_count, sum(value) AS value_sum
FROM (
    SELECT *, 'table' AS origin FROM fresh
    UNION ALL
    SELECT *, 'archive' FROM ({METRIC_VALUES}) ANTI JOIN fresh USING (metric, snapshot_date)
)
GROUP BY ALL
"""

BACKFILL_MISSING_DAYS = f"""
WITH filled AS (
    SELECT * FROM ({SILVER_TITLES}) ANTI JOIN title_history USING (snapshot_date)
    WHERE snapshot_date > (SELECT min(snapshot_date) FROM title_history)
      AND snapshot_date < (SELECT max(snapshot_date) FROM title_history)
), repaired AS (
    FROM filled UNION ALL BY NAME FROM title_history
)
SELECT snapshot_date, tmdb_id,
       if(snapshot_date IN (SELECT snapshot_date FROM filled), 'filled', 'next_day') AS reason,
       popularity_change, trend_direction, velocity_score, velocity_label
FROM ({over("repaired", MOVEMENT)})
WHERE snapshot_date IN (SELECT unnest([snapshot_date, snapshot_date + 1]) FROM filled)
"""

_CONTROL_TOTALS = f"""
SELECT metric AS table_name, snapshot_date, count(*) AS row_count, sum(value) AS value_sum
FROM (
    SELECT metric, snapshot_date, value FROM ({METRIC_VALUES})
    UNION ALL
    SELECT 'silver_titles', snapshot_date, popularity FROM title_history
)
GROUP BY ALL
"""

WITHDRAW_TITLES = f"""
WITH remaining AS (
    FROM title_history ANTI JOIN (FROM trending_log WHERE (raw_json ->> 'adult') = 'true') USING (tmdb_id)
)
SELECT table_name, snapshot_date, before.row_count AS rows_before, coalesce(after.row_count, 0) AS rows_after,
       after.value_sum
FROM ({_CONTROL_TOTALS}) AS before
LEFT JOIN ({over("remaining", _CONTROL_TOTALS)}) AS after USING (table_name, snapshot_date)
"""
