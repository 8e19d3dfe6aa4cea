"""DuckDB reference queries for the catalog jobs. The tests compare each job's output with its reference query."""

from marquee.metrics.sql import split_names
from marquee.snapshot.sql import (
    RATING_RECENCY_ORDER,
    LATEST_RATINGS,
    SILVER_TITLES,
    latest_per_day_sql,
)
from marquee.trends.sql import LATEST_TITLE_ROWS


def _parse_int_sql(column: str) -> str:
    return f"CASE WHEN regexp_full_match({column}, '[0-9]{{1,9}}') THEN {column}::INTEGER END AS {column}"


RATED_CATALOG = f"""
SELECT tconst, title_type, primary_title, original_title,
       CASE is_adult WHEN '1' THEN true WHEN '0' THEN false END AS is_adult,
       {_parse_int_sql("start_year")}, {_parse_int_sql("end_year")}, {_parse_int_sql("runtime_minutes")},
       genres, imdb_rating, imdb_vote_count
FROM (
    SELECT DISTINCT ON (tconst) * EXCLUDE (ingested_at, source) FROM basics_log
    WHERE ingested_at = (SELECT max(ingested_at) FROM basics_log) AND tconst IS NOT NULL
    ORDER BY ALL DESC NULLS LAST
)
LEFT JOIN ({LATEST_RATINGS}) USING (tconst)
"""

CATALOG_GENRE_LEADERS = f"""
WITH entry AS (
    SELECT tconst, primary_title, imdb_rating, imdb_vote_count,
           unnest(list_distinct({split_names("genres", ",")})) AS genre
    FROM ({RATED_CATALOG}) WHERE imdb_rating IS NOT NULL AND imdb_vote_count > 0
), scored AS (
    SELECT *, sum(imdb_rating * imdb_vote_count) OVER peers / sum(imdb_vote_count) OVER peers AS genre_rating,
           (imdb_vote_count * imdb_rating + 1000 * genre_rating) / (imdb_vote_count::BIGINT + 1000) AS score
    FROM entry WINDOW peers AS (PARTITION BY genre)
)
SELECT genre, row_number() OVER (PARTITION BY genre ORDER BY round(score, 9) DESC, tconst)::INTEGER AS rank,
       * EXCLUDE (genre)
FROM scored QUALIFY rank <= 10
"""

CATALOG_TRENDING_REACH = f"""
SELECT title_type, start_year - start_year % 10 AS release_decade, count(*) AS title_count,
       count(*) FILTER (trended) AS trended_count, count(*) FILTER (trended) / count(*) AS trended_share,
       avg(imdb_rating) FILTER (trended) AS trended_rating,
       avg(imdb_rating) FILTER (NOT trended) AS other_rating
FROM (SELECT *, EXISTS (FROM title_history WHERE imdb_id = tconst) AS trended FROM ({RATED_CATALOG}))
WHERE start_year IS NOT NULL
GROUP BY ALL
"""

UPSERT_CURRENT_RATINGS = f"""
SELECT * FROM ({LATEST_RATINGS})
JOIN (SELECT tconst, min(ingested_at) AS first_seen_at FROM ratings_log GROUP BY tconst) USING (tconst)
"""

RATING_DUMP_CHANGES = f"""
WITH step AS (
    SELECT lag(ingested_at) OVER (ORDER BY ingested_at) AS earlier, ingested_at AS later
    FROM (SELECT DISTINCT ingested_at FROM ratings_log) QUALIFY earlier IS NOT NULL
), reading AS (
    SELECT * FROM ratings_log WHERE tconst IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ingested_at, tconst ORDER BY {RATING_RECENCY_ORDER}) = 1
)
SELECT later AS ingested_at, tconst,
       CASE WHEN was.earlier IS NULL THEN 'added' WHEN now.earlier IS NULL THEN 'removed'
            ELSE 'changed' END AS change_type,
       was.average_rating AS old_rating, now.average_rating AS new_rating,
       was.num_votes AS old_votes, now.num_votes AS new_votes
FROM (FROM reading JOIN step ON ingested_at = earlier) AS was
FULL JOIN (FROM reading JOIN step ON ingested_at = later) AS now USING (later, tconst)
WHERE change_type <> 'changed'
   OR old_rating IS DISTINCT FROM new_rating OR old_votes IS DISTINCT FROM new_votes
"""

RATINGS_AS_OF_SNAPSHOT = f"""
SELECT snapshot_date, tmdb_id, imdb_id, average_rating AS as_of_rating, num_votes AS as_of_votes,
       ingested_at AS rated_at, imdb_rating AS latest_rating,
       average_rating IS DISTINCT FROM imdb_rating AS restated
FROM ({SILVER_TITLES})
LEFT JOIN (
    FROM ratings_log
    QUALIFY row_number() OVER (PARTITION BY tconst, ingested_at ORDER BY {RATING_RECENCY_ORDER}) = 1
) ON tconst = imdb_id AND CAST(ingested_at AS DATE) <= snapshot_date
QUALIFY row_number() OVER (PARTITION BY snapshot_date, tmdb_id ORDER BY {RATING_RECENCY_ORDER}) = 1
"""

RATING_SOURCE_AGREEMENT = f"""
SELECT coalesce(media_type, 'unknown') AS media_type,
       CAST(10 ** floor(log10(tmdb_vote_count)) AS INTEGER) AS vote_band, count(*) AS title_count,
       avg(tmdb_vote_average) AS avg_tmdb_score, avg(imdb_rating) AS avg_imdb_rating,
       avg(abs(tmdb_vote_average - imdb_rating)) AS mean_abs_gap,
       CASE WHEN count(DISTINCT tmdb_vote_average) > 1 AND count(DISTINCT imdb_rating) > 1
            THEN corr(tmdb_vote_average, imdb_rating) END AS correlation
FROM ({LATEST_TITLE_ROWS})
WHERE tmdb_vote_average IS NOT NULL AND imdb_rating IS NOT NULL AND tmdb_vote_count > 0
GROUP BY ALL
"""

TITLE_IDENTITY_CLUSTERS = """
WITH RECURSIVE mention AS (
    SELECT {'tmdb_id': tmdb_id, 'media_type': media_type} AS entry, nullif(imdb_id, '') AS imdb_id
    FROM (
        SELECT media_type, tmdb_id, imdb_id FROM title_history
        UNION SELECT media_type, tmdb_id, imdb_id FROM details_log
    )
    WHERE media_type IN ('movie', 'tv') AND tmdb_id IS NOT NULL
), reach AS (
    SELECT entry, entry AS reached FROM mention
    UNION
    SELECT reach.entry, there.entry
    FROM reach JOIN mention AS here ON here.entry = reached JOIN mention AS there USING (imdb_id)
)
SELECT entry.media_type, entry.tmdb_id, min(reached).media_type AS root_media_type,
       min(reached).tmdb_id AS root_tmdb_id, count(*) AS cluster_size
FROM reach GROUP BY entry
"""

FILL_MISSING_GENRES = f"""
WITH named AS (
    SELECT CAST(item ->> 'id' AS BIGINT) AS id, trim(item ->> 'name', ' ') AS name
    FROM (SELECT unnest(json_extract(if(json_valid(genres), genres, '[]'), '$[*]')) AS item FROM details_log)
), dictionary AS (
    SELECT map(list(id), list(name)) AS name_of
    FROM (
        SELECT id, name FROM named WHERE id IS NOT NULL AND name <> '' GROUP BY id, name
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY count(*) DESC, name) = 1
    )
), bare AS (
    SELECT snapshot_date, tmdb_id, (FROM dictionary) AS name_of,
           json_extract_string(if(json_valid(genre_ids), genre_ids, '[]'), '$[*]') AS ids
    FROM ({SILVER_TITLES}) JOIN ({latest_per_day_sql("trending_log")}) USING (snapshot_date, tmdb_id)
    WHERE genres = ''
)
SELECT snapshot_date, tmdb_id, coalesce(array_to_string(names, '|'), '') AS genres,
       CAST(len(names) - list_count(names) AS INTEGER) AS unknown_ids
FROM (SELECT *, [name_of[CAST(id AS BIGINT)] FOR id IN ids] AS names FROM bare)
"""

TRENDING_VOTE_GROWTH = f"""
WITH votes AS (
    SELECT tconst, ingested_at, max(num_votes) AS votes FROM ratings_log WHERE num_votes IS NOT NULL GROUP BY ALL
), taken AS (
    SELECT tconst, (title_type, start_year // 10, length(CAST(early.votes AS VARCHAR))) AS kind,
           early.votes AS start_votes, CAST(late.votes AS BIGINT) - early.votes AS votes_gained,
           tconst IN (SELECT imdb_id FROM details_log WHERE imdb_id IS NOT NULL) AS trended
    FROM ({RATED_CATALOG}) JOIN votes AS early USING (tconst) JOIN votes AS late USING (tconst)
    WHERE start_year IS NOT NULL AND early.ingested_at < late.ingested_at
      AND early.ingested_at = (SELECT min(ingested_at) FROM ratings_log)
      AND late.ingested_at = (SELECT max(ingested_at) FROM ratings_log)
)
SELECT own.tconst, own.start_votes, own.votes_gained, count(peer.tconst) AS peer_count,
       median(CAST(peer.votes_gained AS DOUBLE)) AS peer_median_gain,
       avg((sign(own.votes_gained - peer.votes_gained) + 1) / 2) AS outgrown_share
FROM (FROM taken WHERE trended) AS own LEFT JOIN (FROM taken WHERE NOT trended) AS peer USING (kind)
GROUP BY ALL
"""
