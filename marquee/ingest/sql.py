"""DuckDB reference queries for the ingestion jobs. Tests compare each job's output with its reference query."""

_PAGES = """
SELECT *, coalesce(json_array_length(doc, '$.results'), 0) = 0
          OR page_no >= least(5, coalesce(CAST(doc ->> 'total_pages' AS INTEGER), 1)) AS stops
FROM (
    SELECT DISTINCT pull_id, pulled_at, page_no, body,
           CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS doc
    FROM feed_pages WHERE feed_media = 'all' AND feed_window = 'day'
)
"""

FAILED_FEED_PULLS = f"""
WITH page AS ({_PAGES})
SELECT pull_date, pull_id, page_no,
       CASE WHEN stops IS NULL THEN 'missing_page' WHEN body IS NULL THEN 'null_page'
            ELSE 'unparsable_page' END AS reason
FROM (SELECT DISTINCT pull_id, pulled_at::DATE AS pull_date, unnest([1, 2, 3, 4, 5]) AS page_no FROM page)
LEFT JOIN page USING (pull_id, page_no)
WHERE stops IS NOT false
QUALIFY page_no = min(page_no) OVER (PARTITION BY pull_id) AND doc IS NULL
"""

FEED_RECORDS = f"""
WITH page AS (
    SELECT * FROM ({_PAGES}) WHERE page_no >= 1
), ending AS (
    SELECT pull_id, min(page_no) AS last_page FROM page WHERE stops GROUP BY pull_id
), needed AS (
    SELECT * FROM page JOIN ending USING (pull_id)
    WHERE page_no <= last_page
    QUALIFY count(doc) OVER (PARTITION BY pull_id) = last_page
), listed AS (
    SELECT pull_id, pulled_at, page_no, unnest(records) AS record, generate_subscripts(records, 1) AS place
    FROM (SELECT *, json_extract(doc, '$.results[*]') AS records FROM needed)
)
SELECT pull_id,
       CAST(row_number() OVER (PARTITION BY pull_id ORDER BY page_no, place) AS INTEGER) AS record_no,
       pulled_at, record
FROM listed
"""

TRENDING_COLUMNS = """
CASE WHEN json_exists(record, '$.media_type') THEN record ->> 'media_type' ELSE 'unknown' END AS media_type,
CAST(record ->> 'id' AS BIGINT) AS tmdb_id,
coalesce(nullif(record ->> 'title', ''), record ->> 'name') AS title,
coalesce(nullif(record ->> 'original_title', ''), record ->> 'original_name') AS original_title,
record ->> 'overview' AS overview,
CAST(record ->> 'popularity' AS DOUBLE) AS popularity,
CAST(record ->> 'vote_average' AS DOUBLE) AS vote_average,
CAST(record ->> 'vote_count' AS INTEGER) AS vote_count,
coalesce(nullif(record ->> 'release_date', ''), record ->> 'first_air_date') AS release_date,
CASE WHEN json_exists(record, '$.genre_ids')
     THEN replace(coalesce(record ->> 'genre_ids', 'null'), ',', ', ') ELSE '[]' END AS genre_ids
"""

INGEST_TRENDING_FEED = f"""
SELECT pull_id, record_no, pulled_at AS ingested_at, 'tmdb_trending' AS source, {TRENDING_COLUMNS}
FROM ({FEED_RECORDS})
"""

DETAIL_REQUESTS = f"""
SELECT pull_id, record_no, pulled_at, media_type, CAST(pulled_at AS DATE) AS pull_date,
       '/' || media_type || '/' || id AS request_path
FROM (
    SELECT *, CAST(record ->> 'id' AS BIGINT) AS id,
           if(json_exists(record, '$.media_type'), record ->> 'media_type', 'movie') AS media_type
    FROM ({FEED_RECORDS})
)
WHERE id <> 0 AND media_type IN ('movie', 'tv')
"""

RESPONSES = """
SELECT *, CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS doc
FROM detail_responses
"""

REQUESTS_WITH_RESPONSES = f"""
SELECT * FROM ({DETAIL_REQUESTS}) LEFT JOIN (
    SELECT *, CAST(fetched_at AS DATE) AS pull_date FROM ({RESPONSES})
    QUALIFY row_number() OVER (
        PARTITION BY request_path, CAST(fetched_at AS DATE) ORDER BY fetched_at DESC, response_id DESC) = 1
) USING (request_path, pull_date)
"""

DETAIL_COLUMNS = """
doc ->> '$.external_ids.imdb_id' AS imdb_id,
CAST(coalesce(nullif(doc ->> 'runtime', '0'), doc ->> '$.episode_run_time[0]') AS INTEGER) AS runtime,
CAST(doc ->> 'revenue' AS BIGINT) AS revenue,
CAST(doc ->> 'budget' AS BIGINT) AS budget
"""


def join_names_sql(json_expr: str, path: str = "$") -> str:
    """Build a SQL expression that joins the non-empty names in the JSON array at `path` in `json_expr` with `|`."""
    names_expr = f"json_extract_string(CASE WHEN json_valid({json_expr}) THEN {json_expr} END, '{path}[*].name')"
    return f"coalesce(array_to_string([name FOR name IN {names_expr} IF name <> ''], '|'), '')"


INGEST_TITLE_DETAILS = f"""
SELECT pull_id, record_no, pulled_at AS ingested_at, 'tmdb_details' AS source, media_type,
       CAST(doc ->> 'id' AS BIGINT) AS tmdb_id, {DETAIL_COLUMNS},
       {join_names_sql("doc", "$.genres")} AS genre_names, {join_names_sql("doc", "$.networks")} AS network_names
FROM ({REQUESTS_WITH_RESPONSES})
WHERE http_status = 200 AND doc IS NOT NULL
"""

FAILED_DETAIL_LOOKUPS = f"""
SELECT pull_date, request_path,
       CASE WHEN response_id IS NULL THEN 'no_response'
            WHEN http_status = 200 THEN 'bad_body' ELSE 'http_error' END AS reason,
       http_status, count(*) AS skipped_records
FROM ({REQUESTS_WITH_RESPONSES})
WHERE http_status IS DISTINCT FROM 200 OR doc IS NULL
GROUP BY ALL
"""

LOOKUP_TITLE_DETAILS = f"""
SELECT lookup_type, tmdb_id, doc IS NOT NULL AS found, fetched_at, {DETAIL_COLUMNS}
FROM (SELECT DISTINCT if(media_type = 'movie', 'movie', 'tv') AS lookup_type, tmdb_id FROM title_history)
LEFT JOIN (SELECT * FROM ({RESPONSES}) WHERE http_status = 200 AND doc IS NOT NULL)
       ON request_path = '/' || lookup_type || '/' || tmdb_id
QUALIFY row_number() OVER (PARTITION BY lookup_type, tmdb_id ORDER BY fetched_at DESC, response_id DESC) = 1
"""


def split_dump_lines_sql(table: str, num_fields: int) -> str:
    """Build a query that splits a dump table's data lines with exactly `num_fields` fields into a `cell` list."""
    return rf"""
    SELECT dump_date, [nullif(nullif(piece, ''), '\N') FOR piece IN pieces] AS cell
    FROM (SELECT dump_date, string_split(line_text, chr(9)) AS pieces FROM {table})
    WHERE len(pieces) = {num_fields} AND pieces[1] <> 'tconst'
    """


BASICS_LINES = f"""
SELECT dump_date, cell[1] AS tconst, cell[2] AS title_type, cell[3] AS primary_title,
       cell[4] AS original_title, cell[5] AS is_adult, cell[6] AS start_year, cell[7] AS end_year,
       cell[8] AS runtime_minutes, cell[9] AS genres
FROM ({split_dump_lines_sql("basics_dump", 9)})
"""

RATINGS_LINES = f"""
SELECT dump_date, cell[1] AS tconst, TRY_CAST(cell[2] AS DOUBLE) AS average_rating,
       TRY_CAST(cell[3] AS INTEGER) AS num_votes
FROM ({split_dump_lines_sql("ratings_dump", 3)})
WHERE (cell[2] IS NULL OR regexp_full_match(cell[2], '[0-9]+([.][0-9]+)?'))
  AND (cell[3] IS NULL OR regexp_full_match(cell[3], '[0-9]+') AND TRY_CAST(cell[3] AS DOUBLE) <= 2147483647)
"""

INGEST_BASICS_DUMP = f"""
SELECT dump_date + TIME '06:00:00' AS ingested_at, 'imdb_basics' AS source, * EXCLUDE (dump_date)
FROM ({BASICS_LINES})
WHERE title_type IN ('movie', 'tvSeries', 'tvMiniSeries', 'tvMovie')
"""

INGEST_RATINGS_DUMP = f"""
SELECT dump_date + TIME '06:00:00' AS ingested_at, 'imdb_ratings' AS source, * EXCLUDE (dump_date)
FROM ({RATINGS_LINES})
"""

REJECTED_DUMP_LINES = r"""
SELECT dump, dump_date, line_text,
       CASE WHEN len(cell) <> if(dump = 'basics_dump', 9, 3) THEN 'wrong_field_count'
            WHEN dump = 'basics_dump' THEN NULL
            WHEN NOT regexp_full_match(cell[2], '|\\N|[0-9]+([.][0-9]+)?') THEN 'bad_average_rating'
            WHEN NOT regexp_full_match(cell[3], '|\\N|[0-9]+') THEN 'bad_num_votes'
            WHEN TRY_CAST(cell[3] AS DOUBLE) > 2147483647 THEN 'bad_num_votes' END AS reason
FROM (
    SELECT *, string_split(line_text, chr(9)) AS cell
    FROM (
        SELECT 'basics_dump' AS dump, * FROM basics_dump UNION ALL SELECT 'ratings_dump', * FROM ratings_dump
    )
)
WHERE line_text <> '' AND cell[1] <> 'tconst' AND reason IS NOT NULL
"""
