"""DuckDB reference queries for the snapshot jobs. Tests compare each job's output with its reference query."""

from marquee.ingest.sql import join_names_sql


def latest_per_day_sql(log_table: str, tie_break: str = "raw_json DESC") -> str:
    """Return SQL that selects the latest raw log record per ID and day, adding the day as `snapshot_date`."""
    return f"""
    SELECT *, CAST(ingested_at AS DATE) AS snapshot_date FROM {log_table} WHERE tmdb_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY CAST(ingested_at AS DATE), tmdb_id ORDER BY ingested_at DESC, {tie_break}) = 1
    """


RATING_RECENCY_ORDER = (
    "ingested_at DESC, num_votes DESC NULLS LAST, average_rating DESC NULLS LAST"
)

LATEST_RATINGS = f"""
SELECT tconst, average_rating AS imdb_rating, num_votes AS imdb_vote_count, ingested_at AS rated_at
FROM ratings_log WHERE tconst IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY tconst ORDER BY {RATING_RECENCY_ORDER}) = 1
"""

YEAR_OF_RELEASE = """
CASE WHEN regexp_full_match(left(release_date, 4), '[0-9]+') THEN CAST(left(release_date, 4) AS INTEGER) END
"""

SILVER_TITLES = f"""
SELECT snapshot_date, seen.media_type, tmdb_id, imdb_id, title, {YEAR_OF_RELEASE} AS release_year,
       runtime AS runtime_minutes, {join_names_sql("genres")} AS genres, {join_names_sql("networks")} AS networks,
       popularity, vote_average AS tmdb_vote_average, vote_count AS tmdb_vote_count,
       imdb_rating, imdb_vote_count, revenue, budget
FROM ({latest_per_day_sql("trending_log")}) AS seen
LEFT JOIN ({latest_per_day_sql("details_log")}) USING (snapshot_date, tmdb_id)
LEFT JOIN ({LATEST_RATINGS}) ON tconst = imdb_id
WHERE title IS NOT NULL
"""

RESTORE_HISTORY = f"""
WITH run AS (SELECT max(snapshot_date) FROM title_history),
     built AS (SELECT * FROM ({SILVER_TITLES}) WHERE snapshot_date < (FROM run))
SELECT *, 'table' AS origin FROM built
UNION ALL BY NAME
SELECT *, 'archive' AS origin FROM title_history
WHERE snapshot_date <> (FROM run) AND snapshot_date NOT IN (SELECT snapshot_date FROM built)
"""

REPLACE_SNAPSHOT = f"""
WITH span AS (
    SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS snapshot_date
    FROM (SELECT CAST(ingested_at AS DATE) AS day FROM trending_log)
), afterwards AS (
    SELECT snapshot_date, popularity FROM ({SILVER_TITLES})
    UNION ALL
    SELECT snapshot_date, popularity FROM title_history ANTI JOIN span USING (snapshot_date)
)
SELECT day AS snapshot_date, day IN (FROM span) AS rebuilt,
       (SELECT count(*) FROM title_history WHERE snapshot_date = day) AS rows_before,
       (SELECT count(*) FROM afterwards WHERE snapshot_date = day) AS rows_after,
       (SELECT sum(popularity) FROM afterwards WHERE snapshot_date = day) AS popularity_sum
FROM (SELECT snapshot_date AS day FROM span UNION SELECT snapshot_date FROM title_history)
"""
