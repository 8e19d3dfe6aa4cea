"""DuckDB reference SQL for the exact trend analyses. The tests compare each analysis against its query."""

from marquee.metrics.sql import (
    DAY_OVER_DAY,
    EXPLODED_GENRES,
    GENRE_PERFORMANCE,
    VOTE_WEIGHTED_RATING,
    split_names,
)

LATEST_TITLE_ROWS = """
SELECT * FROM title_history QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY tmdb_id)
"""

_GENRES = f"list_distinct({split_names('genres')})"
_NETWORKS = f"list_distinct({split_names('networks')})"
_WEEK_START = "CAST(date_trunc('week', snapshot_date) AS DATE)"

TRENDING_STREAKS = """
SELECT tmdb_id, min(snapshot_date) AS start_date, max(snapshot_date) AS end_date,
       count(*) AS snapshot_count, max(popularity) AS peak_popularity,
       end_date = (SELECT max(snapshot_date) FROM title_history) AS ongoing
FROM (
    SELECT *, dense_rank() OVER (ORDER BY snapshot_date)
              - rank() OVER (PARTITION BY tmdb_id ORDER BY snapshot_date) AS island
    FROM title_history
)
GROUP BY tmdb_id, island
"""

TITLE_LIFECYCLE = """
SELECT *, (
    SELECT CAST(min(later.snapshot_date) - peak_date AS INTEGER) FROM title_history AS later
    WHERE later.tmdb_id = life.tmdb_id AND later.snapshot_date > peak_date
      AND later.popularity <= peak_popularity / 2
) AS days_to_half
FROM (
    SELECT tmdb_id, min(snapshot_date) AS first_date, max(snapshot_date) AS last_date,
           count(*) AS days_trending, max(popularity) AS peak_popularity,
           first(snapshot_date ORDER BY popularity DESC, snapshot_date) FILTER (known) AS peak_date,
           min(place) FILTER (known) AS best_rank
    FROM (
        SELECT *, popularity IS NOT NULL AS known,
               rank() OVER (PARTITION BY snapshot_date ORDER BY popularity DESC NULLS LAST) AS place
        FROM title_history
    )
    GROUP BY tmdb_id
) AS life
"""

TITLE_VERSIONS = """
WITH carried AS (
    SELECT tmdb_id, snapshot_date, title,
           coalesce(last_value(nullif(genres, '') IGNORE NULLS) OVER life, '') AS genres,
           coalesce(last_value(nullif(networks, '') IGNORE NULLS) OVER life, '') AS networks
    FROM title_history WINDOW life AS (PARTITION BY tmdb_id ORDER BY snapshot_date)
), flagged AS (
    SELECT *, [title, genres, networks] IS DISTINCT FROM
              lag([title, genres, networks]) OVER (PARTITION BY tmdb_id ORDER BY snapshot_date) AS differs
    FROM carried
), numbered AS (
    SELECT *, count_if(differs) OVER (PARTITION BY tmdb_id ORDER BY snapshot_date)::INTEGER AS version_no
    FROM flagged
)
SELECT tmdb_id, version_no, title, genres, networks, min(snapshot_date) AS valid_from,
       lead(min(snapshot_date)) OVER (PARTITION BY tmdb_id ORDER BY version_no) AS valid_to,
       count(*) AS snapshot_count
FROM numbered GROUP BY tmdb_id, version_no, title, genres, networks
"""

POPULARITY_SPIKES = """
SELECT now.snapshot_date, now.tmdb_id, now.popularity, count(past.popularity) AS baseline_days,
       avg(past.popularity) AS baseline_mean,
       (now.popularity - baseline_mean) / stddev_samp(past.popularity) AS z_score
FROM title_history AS now JOIN title_history AS past
  ON past.tmdb_id = now.tmdb_id AND now.snapshot_date - past.snapshot_date BETWEEN 1 AND 7
GROUP BY now.snapshot_date, now.tmdb_id, now.popularity
HAVING baseline_days >= 4 AND count(DISTINCT past.popularity) > 1 AND abs(z_score) >= 3
"""

CATALOG_RESURGENCE = """
SELECT now.snapshot_date, now.tmdb_id, now.title, now.release_year, now.popularity,
       CAST(now.snapshot_date - max(past.snapshot_date) - 1 AS INTEGER) AS days_away,
       max(past.popularity) AS earlier_peak, coalesce(now.popularity > earlier_peak, false) AS new_peak
FROM title_history AS now JOIN title_history AS past
  ON past.tmdb_id = now.tmdb_id AND past.snapshot_date < now.snapshot_date
WHERE now.release_year >= 1950 AND year(now.snapshot_date) - now.release_year >= 10
GROUP BY now.snapshot_date, now.tmdb_id, now.title, now.release_year, now.popularity
HAVING days_away >= 7
"""

SMOOTHED_POPULARITY = """
WITH RECURSIVE reading AS (
    SELECT snapshot_date, tmdb_id, popularity,
           row_number() OVER (PARTITION BY tmdb_id ORDER BY snapshot_date) AS place
    FROM title_history WHERE popularity IS NOT NULL
), series AS (
    SELECT *, popularity AS smoothed FROM reading WHERE place = 1
    UNION ALL
    SELECT reading.*, pow(0.7, reading.snapshot_date - series.snapshot_date) * smoothed
           + (1 - pow(0.7, reading.snapshot_date - series.snapshot_date)) * reading.popularity
    FROM series JOIN reading ON reading.tmdb_id = series.tmdb_id AND reading.place = series.place + 1
)
SELECT * EXCLUDE (place) FROM series
"""

CHART_TURNOVER = """
WITH chart AS (
    SELECT snapshot_date, list(tmdb_id) AS ids, count(*) FILTER (is_debut) AS debuts
    FROM (
        SELECT *, snapshot_date = min(snapshot_date) OVER (PARTITION BY tmdb_id) AS is_debut
        FROM title_history
    )
    GROUP BY snapshot_date
), paired AS (
    SELECT *, lag(snapshot_date) OVER days AS previous_date, lag(ids, 1, []) OVER days AS earlier_ids
    FROM chart WINDOW days AS (ORDER BY snapshot_date)
), counted AS (
    SELECT *, len(list_intersect(ids, earlier_ids)) AS holdovers FROM paired
)
SELECT snapshot_date, previous_date, len(ids) AS title_count, debuts, holdovers,
       title_count - debuts - holdovers AS comebacks, len(earlier_ids) - holdovers AS exits,
       exits / nullif(len(earlier_ids), 0) AS exit_rate
FROM counted
"""

WEEKLY_TITLE_CHART = f"""
WITH placed AS (
    SELECT *, row_number() OVER (
        PARTITION BY week_start, media_type ORDER BY round(total_popularity, 6) DESC, tmdb_id) AS place
    FROM (
        SELECT {_WEEK_START} AS week_start, media_type, tmdb_id, arg_max(title, snapshot_date) AS title,
               sum(popularity) AS total_popularity, count(*) AS days_trending
        FROM title_history WHERE media_type IN ('movie', 'tv') AND popularity IS NOT NULL GROUP BY ALL
    )
)
SELECT now.week_start, now.media_type, CAST(now.place AS INTEGER) AS rank, now.tmdb_id, now.title,
       now.total_popularity, now.days_trending, past.place AS previous_rank
FROM placed AS now LEFT JOIN placed AS past
  ON past.tmdb_id = now.tmdb_id AND past.media_type = now.media_type AND past.week_start = now.week_start - 7
WHERE now.place <= 50
"""

COHORT_RETENTION = f"""
WITH presence AS (
    SELECT DISTINCT tmdb_id, {_WEEK_START} AS week FROM title_history
), member_week AS (
    SELECT *, unnest(generate_series(0, ((SELECT max(week) FROM presence) - cohort_week) // 7)) AS later
    FROM (
        SELECT tmdb_id, min({_WEEK_START}) AS cohort_week,
               arg_min(coalesce(media_type, 'unknown'), snapshot_date) AS media_type
        FROM title_history GROUP BY tmdb_id
    )
)
SELECT cohort_week, media_type, CAST(later AS INTEGER) AS weeks_since, count(*) AS cohort_size,
       count(week) AS active_titles, count(week) / count(*) AS retention
FROM member_week LEFT JOIN presence
  ON presence.tmdb_id = member_week.tmdb_id AND week - cohort_week = 7 * later
GROUP BY ALL
"""

TOP_DECILE_BREAKOUTS = f"""
SELECT snapshot_date, tmdb_id, popularity, popularity_change,
       rank() OVER (PARTITION BY snapshot_date ORDER BY popularity_change DESC) AS gain_rank,
       count(*) OVER (PARTITION BY snapshot_date) AS compared_titles
FROM ({DAY_OVER_DAY})
WHERE popularity IS NOT NULL AND previous_popularity IS NOT NULL
QUALIFY 10 * (gain_rank - 1) < compared_titles AND popularity_change > 0 AND popularity > 50
"""

CATALOG_VS_NEW_ROLLUP = f"""
WITH aged AS (
    SELECT *, {_WEEK_START} AS week_start, year(snapshot_date) - release_year AS years,
           CASE WHEN years >= 10 THEN 'catalog' WHEN years >= 2 THEN 'recent'
                WHEN years <= 1 THEN 'new' ELSE 'unknown' END AS age
    FROM title_history WHERE media_type IN ('movie', 'tv')
)
SELECT week_start, coalesce(media_type, 'all') AS media_type, coalesce(age, 'all') AS age_class,
       count(*) AS title_days, count(DISTINCT tmdb_id) AS title_count, avg(popularity) AS avg_popularity,
       sum(popularity) / nullif(max(week_total), 0) AS popularity_share
FROM (SELECT *, sum(popularity) OVER (PARTITION BY week_start) AS week_total FROM aged)
GROUP BY week_start, CUBE (media_type, age)
"""

GENRE_MOMENTUM = f"""
WITH daily AS MATERIALIZED (
    SELECT snapshot_date AS day, genre, sum(part) AS attention
    FROM (
        SELECT snapshot_date, unnest({_GENRES}) AS genre, popularity / len({_GENRES}) AS part
        FROM title_history WHERE popularity > 0
    )
    GROUP BY ALL
)
SELECT *, attention_share / nullif(prior_share, 0) AS momentum
FROM (
    SELECT day AS snapshot_date, genre, attention / sum(attention) OVER (PARTITION BY day) AS attention_share,
           (SELECT sum(if(past.genre = now.genre, past.attention, 0)) / sum(past.attention)
            FROM daily AS past WHERE now.day - past.day BETWEEN 1 AND 7) AS prior_share
    FROM daily AS now
)
"""

GENRE_PAIR_AFFINITY = f"""
WITH tagged AS (
    SELECT *, count(*) OVER (PARTITION BY genre) AS titles
    FROM (SELECT tmdb_id, imdb_rating, imdb_vote_count, unnest({_GENRES}) AS genre FROM ({LATEST_TITLE_ROWS}))
)
SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS title_count,
       count(*) * (SELECT count(DISTINCT tmdb_id) FROM tagged) / (a.titles * b.titles) AS lift,
       {VOTE_WEIGHTED_RATING} AS weighted_imdb_rating
FROM tagged AS a JOIN (SELECT tmdb_id, genre, titles FROM tagged) AS b USING (tmdb_id)
WHERE a.genre < b.genre
GROUP BY a.genre, b.genre, a.titles, b.titles HAVING title_count >= 3
"""

NETWORK_SHARE_BY_GENRE = f"""
SELECT *, sum(attention_share ** 2) OVER (PARTITION BY genre) AS concentration
FROM (
    SELECT genre, network, count(DISTINCT tmdb_id) AS title_count,
           sum(part) / sum(sum(part)) OVER (PARTITION BY genre) AS attention_share
    FROM (
        SELECT *, unnest({_NETWORKS}) AS network, popularity / len({_NETWORKS}) AS part
        FROM (SELECT *, unnest({_GENRES}) AS genre FROM title_history)
        WHERE media_type = 'tv' AND popularity > 0
    )
    GROUP BY genre, network
)
"""

BOX_OFFICE_RETURN = f"""
WITH movie AS (
    SELECT * FROM title_history WHERE media_type = 'movie' AND budget > 0 AND revenue > 0
    QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY tmdb_id)
)
SELECT genre, count(*) AS title_count, sum(budget)::BIGINT AS total_budget,
       sum(revenue)::BIGINT AS total_revenue, median(revenue / budget) AS median_multiple,
       avg(if(revenue > budget, 1, 0)) AS profitable_share
FROM (SELECT *, unnest({_GENRES}) AS genre FROM movie)
GROUP BY genre HAVING title_count >= 3
"""

GENRE_RATING_DRIVERS = f"""
WITH rated AS (
    FROM ({GENRE_PERFORMANCE}) WHERE weighted_imdb_rating IS NOT NULL
), moves AS (
    SELECT now.snapshot_date, now.genre, was.weighted_imdb_rating AS previous_rating, now.weighted_imdb_rating AS rating
    FROM rated AS now JOIN rated AS was ON was.genre = now.genre AND was.snapshot_date = now.snapshot_date - 1
), involved AS (
    SELECT moves.*, tmdb_id, seen.snapshot_date = moves.snapshot_date AS later,
           coalesce(imdb_vote_count, 0) AS votes, coalesce(imdb_rating, 0) AS score,
           votes * (score - previous_rating) / sum(votes) OVER (PARTITION BY moves.snapshot_date, moves.genre, later)
               AS pull
    FROM moves JOIN ({EXPLODED_GENRES}) AS seen
      ON seen.genre = moves.genre AND seen.snapshot_date BETWEEN moves.snapshot_date - 1 AND moves.snapshot_date
), titles AS (
    SELECT snapshot_date, genre, previous_rating, rating, tmdb_id,
           bool_and(NOT later) AS departed, bool_and(later) AS arrived, count(DISTINCT later) = 2 AS held,
           sum(votes * score) FILTER (NOT later) AS points_before, sum(votes) FILTER (NOT later) AS votes_before,
           sum(votes * score) FILTER (later) AS points_after, sum(votes) FILTER (later) AS votes_after,
           round(abs(sum(if(later, pull, -pull))), 9) AS shift
    FROM involved GROUP BY ALL
)
SELECT snapshot_date, genre, previous_rating,
       sum(points_before) FILTER (held) / nullif(sum(votes_before) FILTER (held), 0) AS holdover_rating_before,
       sum(points_after) FILTER (held) / nullif(sum(votes_after) FILTER (held), 0) AS holdover_rating_after,
       rating, count(*) FILTER (departed) AS departures, count(*) FILTER (held) AS holdovers,
       count(*) FILTER (arrived) AS arrivals, first(tmdb_id ORDER BY shift DESC, tmdb_id) AS driver_tmdb_id
FROM titles GROUP BY ALL
"""
