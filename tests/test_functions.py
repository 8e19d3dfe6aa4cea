"""Edge case tests for column expressions. The malformed JSON is synthetic."""

import json
from datetime import date, datetime

import pytest
from pyspark.sql.functions import lit, when, zeroifnull

from marquee.functions import dates, json_fields, scoring, text


@pytest.fixture
def check(spark):
    """Return a helper that checks a column function against `(*inputs, expected)` cases.

    Inputs are cast to the given Spark types before the function is applied.
    """

    def assert_cases(func, input_types, cases):
        case_args = (
            [lit(value).cast(dtype) for value, dtype in zip(case, input_types)]
            for case in cases
        )
        results = (
            spark.range(1).select(*(func(*columns) for columns in case_args)).first()
        )
        assert list(results) == [case[-1] for case in cases]

    return assert_cases


def test_first_non_empty_falls_back_only_on_null_or_empty_string(check):
    cases = [
        ("a", "b", "a"),
        (" ", "b", " "),
        ("", "b", "b"),
        ("", None, None),
        (None, "", ""),
    ]
    check(text.first_non_empty, ["string", "string"], cases)


def test_release_year_requires_leading_digits(check):
    valid_cases = [("2022-06-15", 2022), ("2022", 2022), ("199", 199)]
    invalid_cases = [
        (value, None)
        for value in ("99-01", "-123", "+123", " 202", "202\n", "TBA", "", None)
    ]
    check(dates.release_year, ["string"], valid_cases + invalid_cases)


def test_decades_round_down(check):
    check(
        dates.release_decade,
        ["int"],
        [(1999, 1990), (2020, 2020), (-5, -10), (None, None)],
    )
    check(dates.decade_label, ["int"], [(1990, "1990s")])


def test_weeks_start_on_monday(check):
    monday = date(2024, 1, 15)
    check(dates.week_start, ["date"], [(monday, monday), (date(2024, 1, 21), monday)])


def test_hour_start_preserves_hour_in_session_timezone_dst_gap(spark):
    df = spark.sql("SELECT TIMESTAMP_NTZ'2024-03-10 02:30:00' AS stamp")
    assert df.select(dates.hour_start("stamp")).first()[0] == datetime(2024, 3, 10, 2)


def test_names_are_trimmed_of_spaces_only(check):
    delimited_names = " A |A||a| |\tB"
    check(
        text.split_names,
        ["string"],
        [(delimited_names, ["A", "A", "a", "\tB"]), ("", []), (None, None)],
    )
    check(text.distinct_names, ["string"], [(delimited_names, ["A", "a", "\tB"])])
    check(text.comparable_name, ["string"], [("  Thé   END ", "thé end")])


def test_joined_names_preserves_json_array_order(check):
    valid_cases = [
        (
            '[{"id": 1, "name": "Action"}, {"id": 2, "name": "Adventure"}]',
            "Action|Adventure",
        ),
        (
            '[{"name": "North"}, {"name": " South+ "}, {"name": "North"}]',
            "North| South+ |North",
        ),
        ('[{"id": 1}, {"name": ""}, {"name": null}, {"name": "A"}]', "A"),
    ]
    empty_or_invalid = (
        None,
        "",
        "[]",
        "null",
        "[{",
        '[{"name": "A"}',
        '[{"name": "A"}]x',
        '{"name": "A"}',
        "[1]",
    )
    check(
        json_fields.joined_names,
        ["string"],
        valid_cases + [(value, "") for value in empty_or_invalid],
    )


def test_is_object_accepts_only_a_single_complete_object(check):
    def is_object(body):
        return json_fields.is_object(body, json_fields.parse_object(body, "id int"))

    invalid = (
        None,
        "",
        "null",
        "[]",
        '[{"id": 1}]',
        '{"id": 1',
        '{"a": {"id": 1}',
        '{"id": 1}x',
        "{'id': 1}",
    )
    check(
        is_object,
        ["string"],
        [("{}", True), (' {"id": 1}\n', True), *((body, False) for body in invalid)],
    )


def test_append_string_field_preserves_existing_json_text(spark):
    bodies = ['{"a": 1.50, "b": {"c": "}"}} ', "{ }"]
    tagged_cols = (
        json_fields.append_string_field(lit(body), "tag", lit('t"v')) for body in bodies
    )
    populated_result, empty_result = spark.range(1).select(*tagged_cols).first()
    assert populated_result.startswith('{"a": 1.50, "b": {"c": "}"}')
    assert json.loads(populated_result) == {"a": 1.5, "b": {"c": "}"}, "tag": 't"v'}
    assert json.loads(empty_result) == {"tag": 't"v'}


def test_trend_direction_five_percent_thresholds_are_exclusive(check):
    cases = [
        (105, 100, "stable"),
        (105.01, 100, "rising"),
        (95, 100, "stable"),
        (94.99, 100, "falling"),
        (None, 10, "stable"),
        (10, None, "new"),
    ]
    check(scoring.trend_direction, ["double", "double"], cases)


def test_minmax_score_multiplies_before_dividing(check):
    check(
        scoring.minmax_score,
        ["double"] * 3,
        [(11, 0, 20, 55.0), (9, 0, 20, 45.0), (3, 3, 3, 50.0)],
    )


def test_velocity_label_boundary_values(check):
    cases = [
        (90, 50.1, "breakout"),
        (100, 50, "climbing"),
        (100, None, "climbing"),
        (55, 60, "climbing"),
        (54.9, 60, "steady"),
        (45, 60, "fading"),
    ]
    check(scoring.velocity_label, ["double", "double"], cases)


def test_direction_symbol_defaults_to_question_mark(check):
    check(
        scoring.direction_symbol,
        ["string"],
        [("rising", "↑"), ("new", "★"), ("other", "?"), (None, "?")],
    )


def test_is_object_rejects_trailing_content_and_non_standard_json(check):
    def is_object(body):
        return json_fields.is_object(body, json_fields.parse_object(body, "id int"))

    trailing = (
        '{"id": 1} junk }',
        '{"id": 1}{"id": 2}',
        '{"id": 1}}',
        '{"id": 1},{}',
        '{"id": 1}],"values":[{}',
    )
    non_standard = ('{"other": NaN}', '{"other": [-Infinity]}', '{"id": 1,}')
    valid = ('{"other": "NaN} \\" ]"}', '{"other": [{"é": 1e5}]}')
    cases = [
        *((body, False) for body in trailing + non_standard),
        *((body, True) for body in valid),
    ]
    check(is_object, ["string"], cases)


def test_parse_object_or_null_accepts_only_complete_objects(check):
    def parse_id(body):
        parsed = json_fields.parse_object_or_null(body, "id int")
        return when(parsed.isNotNull(), zeroifnull(parsed["id"]))

    # Synthetic malformed bodies.
    malformed = (
        None,
        "",
        "null",
        '""',
        "1",
        '[{"id": 1}]',
        '{"id": 1',
        '{"a": {"id": 1}',
        "{'id': 1}",
        '{"id": "x"}',
    )
    trailing = (
        '{"id": 1}x',
        '{"id": 1}{"id": 2}',
        '{"id": 1}}',
        '{"id": 1},{}',
        '{"id": 1}],"values":[{}',
        "{}]}",
    )
    invalid = (*malformed, *trailing, '{"other": NaN}', '{"id": 1,}')
    valid_cases = [
        ("{}", 0),
        (' {"id": 1}\n', 1),
        ('{"_mark": [], "_unread": "x", "id": 2}', 2),
    ]
    check(parse_id, ["string"], [*valid_cases, *((body, None) for body in invalid)])


def test_joined_names_rejects_trailing_content_and_nan(check):
    malformed = (
        '[{"name": "A"}]]',
        '[{"name": "A"}][]',
        '[{"name": "A"}],[]',
        '[{"name": "A", "id": NaN}]',
    )
    check(
        json_fields.joined_names,
        ["string"],
        [(' [{"name": "Å"}] ', "Å"), *((body, "") for body in malformed)],
    )
