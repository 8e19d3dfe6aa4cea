"""Tests for loading a daily landing partition: file scan counts and malformed line detection."""

from pathlib import Path

import pytest

from marquee import schemas
from marquee.plans.daily import load_landed
from marquee.schemas import (
    DETAIL_RESPONSES,
    FEED_PAGES,
    RAW_DETAILS,
    RAW_TRENDING,
    MALFORMED_LINES,
)
from marquee.sources.landing import Landing
from marquee.sources.tables import Written
from tests.rows import day, page, record, response
from tests.support import make_df, stage_totals, values

JSON_TABLES = (RAW_TRENDING, RAW_DETAILS, MALFORMED_LINES)

# Synthetic partial output from a fetcher that crashed mid-write.
MALFORMED_LINE_REASONS = {
    '{"body": "{\\"res': "unparsable_line",
    '{"body": null}': "no_stamp",
}


@pytest.fixture
def landing(spark, tmp_path):
    return Landing(spark, str(tmp_path / "landing"))


def write_landing_rows(landing, source, rows):
    landing.write(source, make_df(landing.spark, source, rows).coalesce(1))


def write_malformed_lines(landing, source):
    """Write a file of malformed lines to the landing zone and return the expected quarantine rows."""
    partition_dir = Path(landing.path, source.name, f"day={day()}")
    partition_dir.mkdir(parents=True, exist_ok=True)
    (partition_dir / "crashed at 50%.json").write_text(
        "\n\n".join(MALFORMED_LINE_REASONS)
    )
    return [(day(), source.name, *entry) for entry in MALFORMED_LINE_REASONS.items()]


def test_only_files_with_malformed_lines_are_rescanned(spark, landing, working):
    write_landing_rows(
        landing,
        FEED_PAGES,
        [page(pull_id, 1, [record(pull_id)]) for pull_id in range(1, 501)],
    )
    write_landing_rows(
        landing,
        DETAIL_RESPONSES,
        [response(tmdb_id, f"/movie/{tmdb_id}") for tmdb_id in range(1, 501)],
    )
    expected = write_malformed_lines(landing, DETAIL_RESPONSES) + write_malformed_lines(
        landing, FEED_PAGES
    )
    with stage_totals(spark, "inputRecords") as input_records:
        written = load_landed(landing, working, [day()], tables=JSON_TABLES)
    assert [result.rows for result in written.values()] == [500, 500, 4]
    assert values(working.dated(MALFORMED_LINES).read()) == expected
    assert 1_000 < sum(input_records) < 1_500


@pytest.mark.parametrize("adaptive", ["true", "false"])
@pytest.mark.parametrize(
    "pages",
    [
        [],
        [page(1, 1, feed_window="week")],
        [page(1, 1, body=None)],
        [page(1, 1, [record(1)])],
    ],
    ids=["no whole page", "another feed", "no records", "one record"],
)
def test_malformed_lines_are_quarantined_when_few_or_no_rows_load(
    landing, working, configure, pages, adaptive
):
    configure({"spark.sql.adaptive.enabled": adaptive})
    write_landing_rows(landing, FEED_PAGES, pages)
    expected = write_malformed_lines(landing, DETAIL_RESPONSES) + write_malformed_lines(
        landing, FEED_PAGES
    )
    load_landed(landing, working, [day()], tables=JSON_TABLES)
    assert values(working.dated(MALFORMED_LINES).read()) == expected


@pytest.mark.parametrize(
    "tables", [JSON_TABLES, [MALFORMED_LINES]], ids=["without pages", "without a load"]
)
def test_malformed_responses_are_quarantined_without_any_lookups(
    landing, working, tables
):
    write_landing_rows(landing, DETAIL_RESPONSES, [response(1, "/movie/1")])
    expected = write_malformed_lines(landing, DETAIL_RESPONSES)
    load_landed(landing, working, [day()], tables=tables)
    assert values(working.dated(MALFORMED_LINES).read()) == expected


def test_load_is_idempotent_with_nulls_and_duplicates_and_empty_day_writes_nothing(
    landing, working
):
    records = [record(1), record(1), record(None), record(2, title=None)]
    write_landing_rows(
        landing,
        FEED_PAGES,
        [page(1, 1, records), page(1, 1, records), page(2, 1, body=None)],
    )
    write_landing_rows(
        landing,
        DETAIL_RESPONSES,
        [response(1, "/movie/1")] * 2 + [response(2, "/movie/2", body=None)],
    )
    for _ in range(2):
        written = load_landed(landing, working, [day()], tables=JSON_TABLES)
        assert list(written.values()) == [
            Written(4, (day(),), 1),
            Written(2, (day(),), 1),
            Written(),
        ]
    assert (
        values(working.dated(schemas.FAILED_LOOKUPS).read(), "reason")
        == ["bad_body"] * 2
    )
    assert set(load_landed(landing, working, [day(1)]).values()) == {Written()}
