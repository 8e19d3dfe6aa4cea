"""DuckDB reference SQL for the exact (non-approximate) quality checks. Tests compare each check with its SQL."""

from marquee.snapshot.sql import SILVER_TITLES, latest_per_day_sql


def _key_violations_sql(table_name: str, id_column: str) -> str:
    return f"""
    SELECT '{table_name}' AS table_name, ingested_at, CAST({id_column} AS VARCHAR) AS key_value,
           CASE WHEN {id_column} IS NULL THEN 'null_key'
                WHEN count(*) = 1 THEN 'repeated' ELSE 'conflicting' END AS problem,
           CAST(sum(copies) AS BIGINT) AS row_count
    FROM (SELECT *, count(*) AS copies FROM {table_name} GROUP BY ALL)
    GROUP BY ingested_at, {id_column} HAVING {id_column} IS NULL OR row_count > 1
    """


KEY_VIOLATIONS = f"""
{_key_violations_sql("trending_log", "tmdb_id")} UNION ALL {_key_violations_sql("details_log", "tmdb_id")}
UNION ALL {_key_violations_sql("basics_log", "tconst")} UNION ALL {_key_violations_sql("ratings_log", "tconst")}
"""

REPLAY_RAW_FIELDS = f"""
SELECT snapshot_date, tmdb_id,
       raw_json ->> 'original_language' AS original_language, raw_json ->> 'poster_path' AS poster_path,
       CAST(raw_json ->> 'adult' AS BOOLEAN) AS adult,
       CAST(raw_json ->> 'has_trailer' AS BOOLEAN) AS has_trailer,
       CASE WHEN json_type(raw_json, '$.origin_country') = 'ARRAY'
            THEN coalesce(array_to_string(json_extract_string(raw_json, '$.origin_country[*]'), '|'), '')
       END AS origin_countries
FROM ({latest_per_day_sql("trending_log")})
"""

FEED_SCHEMA_DRIFT = """
WITH record AS (
    SELECT CAST(ingested_at AS DATE) AS ingest_date, coalesce(media_type, 'unknown') AS kind, raw_json,
           count(*) OVER (PARTITION BY ingest_date, kind) AS group_rows
    FROM trending_log
)
SELECT ingest_date, kind AS media_type, field_name, count(*) AS present_rows,
       count(*) FILTER (json_type(raw_json, '$."' || field_name || '"') = 'NULL') AS null_rows,
       count(*) / group_rows AS present_share,
       min(ingest_date) OVER (PARTITION BY kind, field_name) AS first_date
FROM (SELECT *, unnest(json_keys(raw_json)) AS field_name FROM record)
GROUP BY ingest_date, kind, field_name, group_rows
"""

SILVER_ROW_RECONCILIATION = """
SELECT snapshot_date, count(*) AS raw_rows,
       count(*) FILTER (tmdb_id IS NULL) AS null_id_rows,
       count(tmdb_id) FILTER (place > 1) AS superseded_rows,
       count(tmdb_id) FILTER (place = 1 AND title IS NULL) AS untitled_rows,
       count(tmdb_id) FILTER (place = 1 AND title IS NOT NULL) AS snapshot_rows
FROM (
    SELECT *, CAST(ingested_at AS DATE) AS snapshot_date, row_number() OVER (
        PARTITION BY snapshot_date, tmdb_id ORDER BY ingested_at DESC, raw_json DESC) AS place
    FROM trending_log
)
GROUP BY snapshot_date
"""

MEDIA_ID_COLLISIONS = """
WITH per_type AS (
    SELECT tmdb_id, media_type, list(DISTINCT CAST(ingested_at AS DATE)) AS days,
           first(title ORDER BY ingested_at DESC, raw_json DESC) FILTER (title IS NOT NULL) AS title
    FROM trending_log WHERE tmdb_id <> 0 GROUP BY ALL
)
SELECT tmdb_id, movie.title AS movie_title, tv.title AS tv_title,
       len(list_intersect(movie.days, tv.days)) AS shared_days
FROM per_type AS movie JOIN per_type AS tv USING (tmdb_id)
WHERE movie.media_type = 'movie' AND tv.media_type = 'tv'
"""

ENRICHMENT_COVERAGE = """
SELECT snapshot_date, count(tmdb_id) AS title_count,
       count(nullif(imdb_id, '')) AS with_imdb_id, count(nullif(genres, '')) AS with_genres,
       count(imdb_rating) AS with_rating, count(release_year) AS with_year,
       count(popularity) AS with_popularity, count(*) FILTER (media_type = 'tv') AS tv_count,
       count(nullif(networks, '')) FILTER (media_type = 'tv') AS tv_with_networks
FROM (
    SELECT CAST(unnest(generate_series(min(snapshot_date), max(snapshot_date), INTERVAL 1 DAY)) AS DATE)
    FROM title_history
) AS days (snapshot_date)
LEFT JOIN title_history USING (snapshot_date)
GROUP BY snapshot_date
"""

_DIFFERENCES = ", ".join(
    f"CASE WHEN kept.{name} IS DISTINCT FROM built.{name} THEN '{name}' END"
    for name in "media_type imdb_id title release_year runtime_minutes genres networks imdb_rating".split()
)

ARCHIVE_DRIFT = f"""
WITH built AS ({SILVER_TITLES})
SELECT snapshot_date, tmdb_id,
       CASE WHEN kept.title IS NULL THEN 'added' WHEN built.title IS NULL THEN 'removed'
            ELSE 'changed' END AS change_type,
       CASE WHEN change_type = 'changed' THEN concat_ws(',', {_DIFFERENCES}) END AS changed_columns
FROM title_history AS kept FULL JOIN built USING (snapshot_date, tmdb_id)
WHERE snapshot_date IN (SELECT snapshot_date FROM built INTERSECT SELECT snapshot_date FROM title_history)
  AND changed_columns IS DISTINCT FROM ''
"""
