"""Reference DuckDB SQL for the individual steps. The tests compare each step's output with its query."""

from marquee.ingest import sql as ingest
from marquee.metrics import sql as metrics
from marquee.plans import sql as plans
from marquee.reports import sql as reports
from marquee.snapshot import sql as snapshot

# Loading

SCAN_BASICS_TSV = f"""
SELECT CAST(ingested_at AS DATE) AS dump_date, * EXCLUDE (ingested_at, source)
FROM ({ingest.INGEST_BASICS_DUMP})
"""
SCAN_RATINGS_TSV = ingest.RATINGS_LINES
SCAN_TRENDING_PAGES = f"""
SELECT pull_id, record_no, pulled_at, CAST(record ->> 'id' AS BIGINT) AS tmdb_id FROM ({ingest.FEED_RECORDS})
"""
FILTER_TITLE_TYPES = f"SELECT dump_date, tconst, title_type FROM ({SCAN_BASICS_TSV})"
STAMP_LINEAGE = f"""
SELECT pull_id, record_no, ingested_at, source, CAST(ingested_at AS DATE) AS ingest_date
FROM ({ingest.INGEST_TRENDING_FEED})
"""
FILTER_ENRICHABLE = ingest.DETAIL_REQUESTS
ENRICH_TRENDING = f"""
SELECT pull_id, record_no, media_type, response_id FROM ({ingest.REQUESTS_WITH_RESPONSES})
WHERE http_status = 200 AND doc IS NOT NULL
"""
NORMALIZE_TRENDING = f"""
SELECT ingested_at, {ingest.TRENDING_COLUMNS} FROM (SELECT ingested_at, raw_json AS record FROM trending_log)
"""
FIRST_NON_EMPTY = f"""
SELECT ingested_at, tmdb_id, title, original_title, release_date FROM ({NORMALIZE_TRENDING})
"""
FIELD_DEFAULTS = f"SELECT ingested_at, tmdb_id, media_type FROM ({NORMALIZE_TRENDING})"
JSON_ENCODE = f"SELECT ingested_at, tmdb_id, genre_ids FROM ({NORMALIZE_TRENDING})"
NORMALIZE_DETAILS = f"""
SELECT ingested_at, CAST(doc ->> 'id' AS BIGINT) AS tmdb_id, {ingest.DETAIL_COLUMNS},
       coalesce(doc ->> 'genres', '[]') AS genres, coalesce(doc ->> 'networks', '[]') AS networks, doc AS raw_json
FROM (SELECT ingested_at, raw_json AS doc FROM details_log)
"""
NESTED_FIELD = f"SELECT ingested_at, tmdb_id, imdb_id FROM ({NORMALIZE_DETAILS})"
RUNTIME_FALLBACK = f"SELECT ingested_at, tmdb_id, runtime FROM ({NORMALIZE_DETAILS})"
SNAPSHOT_DATE = "SELECT ingested_at, tmdb_id, CAST(ingested_at AS DATE) AS snapshot_date FROM trending_log"
_INGEST_DATE = "CAST(ingested_at AS DATE) AS ingest_date"
APPEND_TRENDING = f"SELECT *, {_INGEST_DATE} FROM ({ingest.INGEST_TRENDING_FEED})"
APPEND_DETAILS = f"SELECT * EXCLUDE (genre_names, network_names), {_INGEST_DATE} FROM ({ingest.INGEST_TITLE_DETAILS})"
APPEND_BASICS = f"SELECT *, {_INGEST_DATE} FROM ({ingest.INGEST_BASICS_DUMP})"
APPEND_RATINGS = f"SELECT *, {_INGEST_DATE} FROM ({ingest.INGEST_RATINGS_DUMP})"
ROWS_WRITTEN = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count, count(DISTINCT ingest_date) AS date_count FROM ({query})"
    for name, query in (
        ("raw_trending", APPEND_TRENDING),
        ("raw_details", APPEND_DETAILS),
        ("raw_basics", APPEND_BASICS),
        ("raw_ratings", APPEND_RATINGS),
    )
)

# Conforming

_DAILY_TRENDING = snapshot.latest_per_day_sql("trending_log")
_DAILY_DETAILS = snapshot.latest_per_day_sql("details_log")

FILTER_INGEST_DAY = """
SELECT ingested_at, tmdb_id, title, popularity FROM trending_log
WHERE CAST(ingested_at AS DATE) = (SELECT CAST(max(ingested_at) AS DATE) FROM trending_log)
"""
LATEST_PER_DAY = f"""
SELECT snapshot_date, tmdb_id, ingested_at, media_type, title, popularity FROM ({_DAILY_TRENDING})
"""
DROP_INCOMPLETE = f"SELECT * FROM ({LATEST_PER_DAY}) WHERE title IS NOT NULL"
LATEST_RATING = snapshot.LATEST_RATINGS
GENRE_NAMES = f"SELECT snapshot_date, tmdb_id, {ingest.join_names_sql('genres')} AS genres FROM ({_DAILY_DETAILS})"
NETWORK_NAMES = f"SELECT snapshot_date, tmdb_id, {ingest.join_names_sql('networks')} AS networks FROM ({_DAILY_DETAILS})"
JOIN_DETAILS = f"""
SELECT snapshot_date, tmdb_id, title, imdb_id, runtime_minutes, genres, revenue, budget
FROM ({snapshot.SILVER_TITLES})
"""
JOIN_RATINGS = f"""
SELECT snapshot_date, tmdb_id, imdb_id, imdb_rating, imdb_vote_count
FROM ({_DAILY_DETAILS}) LEFT JOIN ({LATEST_RATING}) ON tconst = imdb_id
"""
PROJECT_SILVER = snapshot.SILVER_TITLES
RELEASE_YEAR = f"""
SELECT snapshot_date, tmdb_id, release_date, {snapshot.YEAR_OF_RELEASE} AS release_year
FROM ({_DAILY_TRENDING}) WHERE title IS NOT NULL
"""
SCAN_SNAPSHOT_TABLE = "SELECT * FROM title_history"
CONFORM_TO_SCHEMA = SCAN_SNAPSHOT_TABLE
ANTI_JOIN_DATES = (
    f"SELECT * FROM title_history ANTI JOIN ({DROP_INCOMPLETE}) USING (snapshot_date)"
)
UNION_BY_NAME = f"""
SELECT *, 'table' AS origin FROM ({snapshot.SILVER_TITLES})
UNION ALL BY NAME SELECT *, 'archive' AS origin FROM title_history
"""
MERGE_SNAPSHOTS = plans.EXPORT_SILVER

# Scoring

_COMPARISON_COLUMNS = "snapshot_date, tmdb_id, popularity, previous_popularity"

JOIN_PREVIOUS_DAY = f"SELECT {_COMPARISON_COLUMNS} FROM ({metrics.DAY_OVER_DAY})"
POPULARITY_CHANGE = (
    f"SELECT {_COMPARISON_COLUMNS}, popularity_change FROM ({metrics.DAY_OVER_DAY})"
)
TREND_DIRECTION = (
    f"SELECT {_COMPARISON_COLUMNS}, trend_direction FROM ({metrics.MOVEMENT})"
)
SNAPSHOT_BOUNDS = f"""
SELECT snapshot_date, tmdb_id, popularity_change, lowest_change, highest_change FROM ({metrics.CHANGE_BOUNDS})
"""
MINMAX_SCORE = f"SELECT snapshot_date, tmdb_id, popularity_change, velocity_score FROM ({metrics.MOVEMENT})"
VELOCITY_LABEL = f"""
SELECT snapshot_date, tmdb_id, popularity, velocity_score, velocity_label FROM ({metrics.MOVEMENT})
"""
SPLIT_TRIM = f"""
SELECT snapshot_date, tmdb_id, genres,
       CASE WHEN genres IS NOT NULL
            THEN coalesce(array_to_string({metrics.split_names("genres")}, '|'), '') END AS cleaned_genres
FROM title_history
"""
FILTER_BLANK_TAGS = "SELECT snapshot_date, tmdb_id, genres FROM title_history WHERE trim(genres, ' |') <> ''"
EXPLODE_TAGS = f"SELECT snapshot_date, tmdb_id, genre FROM ({metrics.EXPLODED_GENRES})"
FILTER_TV = "SELECT snapshot_date, tmdb_id, title, networks FROM title_history WHERE media_type = 'tv'"
WEIGHTED_RATING = f"""
SELECT snapshot_date, genre, count(*) AS title_count, {metrics.VOTE_WEIGHTED_RATING} AS weighted_imdb_rating
FROM ({metrics.EXPLODED_GENRES}) GROUP BY ALL
"""
MIN_GROUP_SIZE = (
    f"SELECT snapshot_date, genre, title_count FROM ({metrics.GENRE_PERFORMANCE})"
)
FILTER_RELEASE_RANGE = """
SELECT snapshot_date, tmdb_id, release_year FROM title_history WHERE release_year BETWEEN 1950 AND 2025
"""
_DECADE = "CAST(floor(release_year / 10) * 10 AS INTEGER) AS release_decade"
RELEASE_DECADE = (
    f"SELECT snapshot_date, tmdb_id, release_year, {_DECADE} FROM title_history"
)
GROUP_COUNT_AVG = f"""
SELECT snapshot_date, {_DECADE}, media_type, count(*) AS title_count,
       avg(popularity) AS avg_popularity, avg(imdb_rating) AS avg_imdb_rating
FROM title_history GROUP BY ALL
"""

# Reporting

_CHART_ENTRIES = "SELECT snapshot_date, tmdb_id, title, popularity FROM title_history"

DISTINCT_DATES = """
SELECT *, lag(snapshot_date) OVER days AS previous_date, lead(snapshot_date) OVER days AS next_date
FROM (SELECT DISTINCT snapshot_date FROM title_history) WINDOW days AS (ORDER BY snapshot_date)
"""
COUNT_DATES = f"SELECT date_count FROM ({reports.REFRESH_STATUS})"
LAST_N_DATES = f"SELECT snapshot_date FROM ({reports.AVAILABLE_DATES}) WHERE rank <= 7"
LATEST_SNAPSHOT = f"{_CHART_ENTRIES} QUALIFY snapshot_date = max(snapshot_date) OVER ()"
FILTER_SNAPSHOT = f"{_CHART_ENTRIES} QUALIFY snapshot_date < max(snapshot_date) OVER ()"
SEMI_JOIN_LEADERS = reports.TOP_TITLE_NAME_MATCHES
TOP_K = f"SELECT *, {reports.POPULARITY_RANK} AS rank FROM ({_CHART_ENTRIES}) QUALIFY rank <= 50"
BOTTOM_K = f"""
SELECT *, {reports.daily_rank("velocity_score DESC, tmdb_id")} AS rank
FROM (FROM ({metrics.CONTENT_VELOCITY}) QUALIFY {reports.daily_rank("velocity_score, tmdb_id DESC")} <= 10)
"""
FILTER_LABELS = f"SELECT * FROM ({metrics.CONTENT_VELOCITY}) WHERE velocity_label IN ('breakout', 'climbing')"
VALUE_COUNTS = f"""
SELECT *, {reports.daily_rank("title_count DESC, velocity_label")} AS rank
FROM (
    SELECT snapshot_date, velocity_label, count(*) AS title_count
    FROM ({metrics.CONTENT_VELOCITY}) GROUP BY ALL
)
"""
DIRECTION_SYMBOL = f"""
SELECT snapshot_date, tmdb_id, trend_direction, {reports.TREND_SYMBOL} AS direction FROM ({metrics.MOVEMENT})
"""
DROP_UNRATED = (
    f"SELECT * FROM ({metrics.NETWORK_SCORECARD}) WHERE avg_imdb_rating IS NOT NULL"
)
SORT_BY_METRIC = f"""
SELECT * FROM ({metrics.GENRE_PERFORMANCE})
ORDER BY snapshot_date, round(weighted_imdb_rating, 9) DESC NULLS LAST, genre
"""
SORT_BY_TIME = f"""
SELECT * FROM ({metrics.CATALOG_ENGAGEMENT}) ORDER BY snapshot_date DESC, release_decade, media_type
"""
DECADE_LABEL = f"""
SELECT snapshot_date, release_decade, media_type, release_decade || 's' AS decade
FROM ({metrics.CATALOG_ENGAGEMENT})
"""
PROJECT_REPORT = f"""
SELECT snapshot_date, network AS "Network", title_count AS "# Titles",
       avg_imdb_rating AS "Avg IMDb Rating", avg_popularity AS "Avg Popularity"
FROM ({metrics.NETWORK_SCORECARD})
"""
