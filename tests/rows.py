"""Factories for synthetic input rows, with defaults so that tests specify only the relevant fields."""

import json
from datetime import date, datetime, time, timedelta

from marquee import schemas
from marquee.snapshot.titles import RawLogs, get_latest_ratings
from tests.support import make_df

MONDAY = date(2024, 1, 15)


def day(offset=0):
    return MONDAY + timedelta(days=offset)


def at(offset=0, hours=6.0):
    return datetime.combine(day(offset), time()) + timedelta(hours=hours)


def title(tmdb_id, offset=0, **fields):
    defaults = {
        "media_type": "movie",
        "title": f"Title {tmdb_id}",
        "release_year": 2020,
        "genres": "",
        "networks": "",
        "popularity": 50.0,
    }
    return {"snapshot_date": day(offset), "tmdb_id": tmdb_id, **defaults, **fields}


def make_title_history(tmdb_id, popularities, start=0, **fields):
    """Build snapshot rows for one title on consecutive days, skipping days whose popularity is `...`."""
    daily_popularity = enumerate(popularities, start)
    return [
        title(tmdb_id, offset, popularity=value, **fields)
        for offset, value in daily_popularity
        if value is not ...
    ]


def _make_raw_row(stamp, source, row):
    return {
        "ingested_at": stamp or at(),
        "source": source,
        "raw_json": json.dumps(row),
        **row,
    }


def make_trending_record(tmdb_id, stamp=None, **fields):
    defaults = {
        "media_type": "movie",
        "title": f"Title {tmdb_id}",
        "popularity": 50.0,
        "genre_ids": "[]",
    }
    return _make_raw_row(
        stamp, "tmdb_trending", {"tmdb_id": tmdb_id, **defaults, **fields}
    )


def detail(tmdb_id, stamp=None, **fields):
    return _make_raw_row(
        stamp, "tmdb_details", {"tmdb_id": tmdb_id, "media_type": "movie", **fields}
    )


def rating(tconst, average_rating, num_votes=100, stamp=None):
    rating_fields = {
        "tconst": tconst,
        "average_rating": average_rating,
        "num_votes": num_votes,
    }
    return {"ingested_at": stamp or at(), "source": "imdb_ratings", **rating_fields}


def names(*name_values):
    return json.dumps(
        [{"id": index, "name": name} for index, name in enumerate(name_values)]
    )


def record(tmdb_id, **fields):
    return {
        "id": tmdb_id,
        "media_type": "movie",
        "title": f"Title {tmdb_id}",
        "popularity": 50.0,
        **fields,
    }


def page(pull_id, page_no, results=(), total_pages=1, **fields):
    body = json.dumps(
        {"page": page_no, "results": list(results), "total_pages": total_pages}
    )
    defaults = {
        "pulled_at": at(),
        "feed_media": "all",
        "feed_window": "day",
        "body": body,
    }
    return {"pull_id": pull_id, "page_no": page_no, **defaults, **fields}


def response(response_id, path, payload=None, **fields):
    body = json.dumps({"id": int(path.rpartition("/")[2]), **(payload or {})})
    defaults = {"fetched_at": at(), "http_status": 200, "body": body}
    return {"response_id": response_id, "request_path": path, **defaults, **fields}


def lines(*texts, offset=0):
    return [{"dump_date": day(offset), "line_text": text} for text in texts]


def history(spark, rows):
    return make_df(spark, schemas.SNAPSHOT, rows)


def make_raw_logs(spark, trending, details=(), ratings=()):
    return RawLogs(
        make_df(spark, schemas.TRENDING_LOG, trending),
        make_df(spark, schemas.DETAILS_LOG, details),
        get_latest_ratings(make_df(spark, schemas.RATINGS_LOG, ratings)),
    )
