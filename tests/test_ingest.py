"""Tests for ingesting landing zone files. The malformed pages, responses and lines are synthetic."""

import gzip
import json

from marquee import schemas
from marquee.ingest import details, dumps, jobs
from marquee.ingest.feed import (
    Feed,
    assemble_pulls,
    failed_pulls,
    explode_pull_records,
    build_raw_trending_rows,
)
from marquee.sources.landing import Landing
from marquee.sources.tables import Written
from tests.rows import at, day, history, lines, page, record, response, title
from tests.support import make_df, get_physical_plan, values


def assemble_test_pulls(spark, pages, feed=Feed()):
    return assemble_pulls(make_df(spark, schemas.FEED_PAGES, pages), feed)


def make_full_pages(pull_id, *page_numbers):
    return [
        page(pull_id, page_no, [record(page_no)], total_pages=500)
        for page_no in page_numbers
    ]


def test_landing_line_and_page_body_are_each_parsed_once(spark, tmp_path):
    landing = Landing(spark, str(tmp_path))
    landing.write(
        schemas.FEED_PAGES,
        make_df(spark, schemas.FEED_PAGES, [page(1, 1, [record(1)])]),
    )
    pulls_df = assemble_pulls(landing.read(schemas.FEED_PAGES))
    assert get_physical_plan(pulls_df).count("from_json(") == 2
    assert get_physical_plan(landing.torn_lines()).count("from_json(") == 1
    assert values(
        build_raw_trending_rows(explode_pull_records(pulls_df)), "tmdb_id"
    ) == [1]


def test_pages_are_read_in_order_until_first_terminal_page(spark):
    pages = [
        *make_full_pages(1, 7, 6, 5, 4, 3, 2, 2, 1),
        *make_full_pages(2, 1, 3),
        page(2, 2, [], total_pages=500),
        page(3, 1, body=json.dumps({"results": [record(9), record(8)]})),
        page(3, 2, body="{"),
        page(4, 1, [record(1)], feed_window="week"),
    ]
    trending_df = build_raw_trending_rows(
        explode_pull_records(assemble_test_pulls(spark, pages))
    )
    first_five = [(1, page_no, page_no) for page_no in range(1, 6)]
    assert values(trending_df, "pull_id", "record_no", "tmdb_id") == [
        *first_five,
        (2, 1, 1),
        (3, 1, 9),
        (3, 2, 8),
    ]
    assert values(
        assemble_test_pulls(spark, pages, Feed(window="week")), "pull_id"
    ) == [4]


def test_failed_pulls_are_reported_and_load_no_rows(spark, working):
    pages = [
        *make_full_pages(1, 1, 3),
        page(2, 1, body=None),
        *make_full_pages(3, 1),
        page(3, 2, body='{"results": ['),
    ]
    pages += [*make_full_pages(4, 6), page(5, 1, [record(1)])]
    assert jobs.load_trending(working, assemble_test_pulls(spark, pages)) == Written(
        1, (day(),), rejected=4
    )
    assert values(
        working.dated(schemas.FAILED_PULLS).read(), "pull_id", "page_no", "reason"
    ) == [
        (1, 2, "missing_page"),
        (2, 1, "null_page"),
        (3, 2, "unparsable_page"),
        (4, 1, "missing_page"),
    ]


def test_movies_and_shows_share_one_schema_and_preserve_raw_json(spark, working):
    records = [
        {
            "id": 2**40,
            "title": "Alpha",
            "release_date": "2022-06-15",
            "genre_ids": [7, 9],
            "new": {"a": [1]},
        },
        {
            "id": 2,
            "media_type": "tv",
            "title": "",
            "name": "Beta",
            "first_air_date": "2021-01-10",
        },
        {"id": 3, "media_type": None, "genre_ids": None},
    ]
    jobs.load_trending(working, assemble_test_pulls(spark, [page(1, 1, records)]))
    stored_df = working.dated(schemas.RAW_TRENDING).read()
    assert values(
        stored_df, "tmdb_id", "media_type", "title", "release_date", "genre_ids"
    ) == [
        (2, "tv", "Beta", "2021-01-10", "[]"),
        (3, None, None, None, "null"),
        (2**40, "unknown", "Alpha", "2022-06-15", "[7, 9]"),
    ]
    assert [
        json.loads(raw_json)
        for _, raw_json in values(stored_df, "record_no", "raw_json")
    ] == records


def test_empty_input_writes_no_files(spark, working, tmp_path):
    pulls_df = assemble_test_pulls(spark, [])
    assert jobs.load_trending(working, pulls_df) == Written()
    assert (
        jobs.load_details(
            working, pulls_df, make_df(spark, schemas.DETAIL_RESPONSES, [])
        )
        == Written()
    )
    assert (
        jobs.load_dump(working, make_df(spark, schemas.BASICS_DUMP, []), dumps.BASICS)
        == Written()
    )
    assert list(tmp_path.rglob("*.parquet")) == []


def test_load_details_uses_latest_response_per_day_and_tolerates_failures(
    spark, working
):
    skipped = [
        record(0),
        record(None),
        record(7, media_type="person"),
        record(8, media_type=None),
    ]
    records = [
        {"id": 1},
        record(2, media_type="tv"),
        record(3),
        record(3),
        record(4),
        record(5),
        *skipped,
    ]
    responses = [
        response(1, "/movie/1", {"runtime": 1}),
        response(
            2,
            "/movie/1",
            {"runtime": 120, "external_ids": {"imdb_id": "tt1"}, "unknown": True},
        ),
        response(
            3,
            "/tv/2",
            {"runtime": 0, "episode_run_time": [45, 50], "external_ids": None},
        ),
        response(4, "/movie/3"),
        response(5, "/movie/3", http_status=429, fetched_at=at(0, 7)),
        response(6, "/movie/4", body='{"id": 4, "run'),
        response(7, "/movie/5", fetched_at=at(1, 0)),
        *(response(10 + tmdb_id, f"/movie/{tmdb_id}") for tmdb_id in (0, 7, 8)),
    ]
    responses_df = make_df(spark, schemas.DETAIL_RESPONSES, responses)
    written = jobs.load_details(
        working, assemble_test_pulls(spark, [page(1, 1, records)]), responses_df
    )
    assert (written.rows, written.rejected) == (2, 3)

    stored_df = working.dated(schemas.RAW_DETAILS).read()
    loaded_rows = values(
        stored_df, "tmdb_id", "media_type", "imdb_id", "runtime", "genres"
    )
    assert loaded_rows == [(1, "movie", "tt1", 120, "[]"), (2, "tv", None, 45, "[]")]
    stored_payload = json.loads(values(stored_df, "raw_json")[0])
    assert stored_payload == {
        **json.loads(responses[1]["body"]),
        "_media_type": "movie",
    }
    assert values(working.dated(schemas.FAILED_LOOKUPS).read().drop("pull_date")) == [
        ("/movie/3", "http_error", 429, 2),
        ("/movie/4", "bad_body", 200, 1),
        ("/movie/5", "no_response", None, 1),
    ]


def test_basics_dump_is_read_without_quote_handling_or_type_inference(
    spark, working, tmp_path
):
    trailing_fields = "\t0\t\\N\t\t90\tDrama"
    tsv_lines = [
        "tconst\ttitleType\tprimaryTitle\toriginalTitle\tisAdult\tstartYear\tendYear\truntimeMinutes\tgenres",
        f'tt1\tmovie\tNA\t"Unclosed {trailing_fields}',
        f"tt2\tshort\tA\tA{trailing_fields}",
        f"tt3\tMovie\tA\tA{trailing_fields}",
        "",
        "tt4\tmovie\tToo short",
    ]
    partition_dir = tmp_path / "landing" / "basics_dump" / f"day={day()}"
    partition_dir.mkdir(parents=True)
    (partition_dir / "titles.tsv.gz").write_bytes(
        gzip.compress("\r\n".join(tsv_lines).encode())
    )

    dump_df = Landing(spark, str(tmp_path / "landing")).read(
        schemas.BASICS_DUMP, [day()]
    )
    assert jobs.load_dump(working, dump_df, dumps.BASICS) == Written(
        1, (day(),), rejected=1
    )
    assert values(working.dated(schemas.RAW_BASICS).read()) == [
        (
            at(0, 6),
            "imdb_basics",
            "tt1",
            "movie",
            "NA",
            '"Unclosed ',
            "0",
            None,
            None,
            "90",
            "Drama",
            day(),
        )
    ]
    assert values(working.dated(schemas.REJECTED_BASICS).read()) == [
        (day(), tsv_lines[-1], "wrong_field_count")
    ]


def test_ratings_are_validated_and_later_loads_preserve_earlier_partitions(
    spark, working
):
    first_batch = lines(
        "tt1\t7.5\t10",
        "\t\\N\t",
        "tt2\t7,5\t1",
        "tt3\t7\t2147483648",
        "tt4\t7\t1.2k",
        "tt5\t7",
    )
    for batch in (first_batch, lines("tt1\t8\t2147483647", offset=1)):
        jobs.load_dump(
            working, make_df(spark, schemas.RATINGS_DUMP, batch), dumps.RATINGS
        )
    stored_rows = values(
        working.dated(schemas.RAW_RATINGS).read(),
        "tconst",
        "average_rating",
        "num_votes",
    )
    assert stored_rows == [
        (None, None, None),
        ("tt1", 7.5, 10),
        ("tt1", 8.0, 2147483647),
    ]
    reasons = values(working.dated(schemas.REJECTED_RATINGS).read(), "reason")
    assert reasons == [
        "bad_average_rating",
        "bad_num_votes",
        "bad_num_votes",
        "wrong_field_count",
    ]


def test_landing_zone_round_trip_preserves_rows(spark, tmp_path):
    landing = Landing(spark, str(tmp_path))
    timestamp = at().replace(microsecond=123456)
    pages = [page(1, 1, body='é\n"\\', pulled_at=timestamp), page(2, 1, body=None)]
    pages_df = make_df(spark, schemas.FEED_PAGES, pages)
    landing.write(schemas.FEED_PAGES, pages_df)
    assert values(landing.read(schemas.FEED_PAGES)) == values(pages_df)
    assert landing.read(schemas.FEED_PAGES, [day(1)]).collect() == []


def test_page_with_trailing_content_or_nan_literal_fails_its_pull(spark):
    # Synthetic corruptions of a valid page.
    valid = '{"results": [{"id": 1, "popularity": 1e999}]}'
    bodies = [
        valid,
        valid + " junk }",
        valid + valid,
        valid.replace("1e999", "NaN"),
        valid.replace("1e999", '"NaN"'),
    ]
    pulls_df = assemble_pulls(
        make_df(
            spark,
            schemas.FEED_PAGES,
            [page(n, 1, body=body) for n, body in enumerate(bodies)],
        )
    )
    assert values(failed_pulls(pulls_df), "pull_id", "reason") == [
        (pull_id, "unparsable_page") for pull_id in (1, 2, 3)
    ]
    assert values(
        build_raw_trending_rows(explode_pull_records(pulls_df)), "pull_id", "popularity"
    ) == [(0, None), (4, None)]


def test_detail_response_with_trailing_content_is_rejected_as_bad_body(spark):
    responses_df = make_df(
        spark,
        schemas.DETAIL_RESPONSES,
        [response(1, "/movie/1", body='{"id": 1, "runtime": 5} junk }')],
    )
    records_df = explode_pull_records(
        assemble_pulls(make_df(spark, schemas.FEED_PAGES, [page(1, 1, [record(1)])]))
    )
    assert values(
        details.join_responses(details.build_detail_requests(records_df), responses_df),
        "reason",
    ) == ["bad_body"]
    assert values(
        details.look_up_details(history(spark, [title(1)]), responses_df), "found"
    ) == [False]


def test_dump_is_scanned_once_for_valid_and_rejected_rows(spark, working):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    dump_df = make_df(
        spark,
        schemas.RATINGS_DUMP,
        lines("tt1\t7.0\t5", "tt2\t7,5\t5", f"tt3\t{'9' * 400}\t5"),
    )
    written = jobs.load_dump(
        working, dump_df.mapInArrow(count_rows, dump_df.schema), dumps.RATINGS
    )
    assert (written.rows, written.rejected, rows_read.value) == (1, 2, 3)
