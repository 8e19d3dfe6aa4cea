"""Column expressions for parsing JSON strings that never raise on malformed input."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    array_remove,
    btrim,
    coalesce,
    concat,
    concat_ws,
    exists,
    from_json,
    get,
    json_object_keys,
    length,
    lit,
    nullif,
    size,
    struct,
    substr,
    to_json,
    transform,
    when,
    xxhash64,
)

from marquee.functions.text import NAME_SEPARATOR

_SENTINEL_FIELD = "_mark"
_CORRUPT_RECORD_COLUMN = "_unread"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}
_WHITESPACE = " \t\r\n"


def _strip_whitespace(text: Column) -> Column:
    return btrim(text, lit(_WHITESPACE))


def _is_single_json_value(text: Column) -> Column:
    """Check that `text` is exactly one JSON value with no trailing content. Never returns null.

    Spark's parser stops after the first value, so the text is wrapped in an array between two sentinels, and the
    parser must find exactly those three elements. The sentinel is the text's own hash, which the text cannot contain.
    """
    sentinel = xxhash64(text).cast("string")
    wrapped_json = concat(
        lit('{"values":["'), sentinel, lit('",'), text, lit(',"'), sentinel, lit('"]}')
    )

    def is_valid(parsed: Column) -> Column:
        values = parsed["values"]
        return (
            parsed[_CORRUPT_RECORD_COLUMN].isNull()
            & (size(values) == 3)
            & (get(values, 0) == sentinel)
            & (get(values, 2) == sentinel)
        )

    # Binding the result to a lambda argument parses the text once, however often it is referenced.
    return exists(
        array(parse_object(wrapped_json, "values array<string>")), is_valid
    ).eqNullSafe(True)


def parse_object(text: Column, schema_ddl: str) -> Column:
    """Parse `text` into a struct with the given Spark DDL schema. Validate with `is_object` if it may be malformed."""
    return from_json(
        text, f"{schema_ddl}, {_CORRUPT_RECORD_COLUMN} string", _STRICT_JSON_OPTIONS
    )


def is_object(text: Column, parsed: Column) -> Column:
    """Check that `text` is one complete JSON object, given its `parse_object` result `parsed`. Never returns null."""
    return (
        parsed.isNotNull()
        & parsed[_CORRUPT_RECORD_COLUMN].isNull()
        & _strip_whitespace(text).endswith("}")
        & _is_single_json_value(text)
    )


def parse_object_or_null(text: Column, schema_ddl: str) -> Column:
    """Parse `text` into a struct with the given schema, or return null if it would fail `is_object`. Parses only once.

    To detect trailing content, the text is wrapped in an array between two sentinel objects that contain its hash.
    """
    sentinel = xxhash64(text).cast("string")
    sentinel_json = concat(lit(f'{{"{_SENTINEL_FIELD}":"'), sentinel, lit('"}'))
    wrapped_json = concat(
        lit('{"values":['),
        sentinel_json,
        lit(","),
        text,
        lit(","),
        sentinel_json,
        lit("]}"),
    )

    def unwrap_if_valid(parsed: Column) -> Column:
        first, value, last = (get(parsed["values"], index) for index in range(3))
        sentinels_match = (
            (size(parsed["values"]) == 3)
            & (first[_SENTINEL_FIELD] == sentinel)
            & (last[_SENTINEL_FIELD] == first[_SENTINEL_FIELD])
        )
        return when(parsed[_CORRUPT_RECORD_COLUMN].isNull() & sentinels_match, value)

    parsed = parse_object(
        wrapped_json, f"values array<struct<{schema_ddl}, {_SENTINEL_FIELD} string>>"
    )
    return get(transform(array(parsed), unwrap_if_valid), 0)


def finite_or_null(number: Column) -> Column:
    """Return a parsed double, or null if it overflowed to infinity."""
    return when(F.abs(number) < math.inf, number)


def default_if_absent(
    value: Column, text: Column, field: str, default: Column
) -> Column:
    """Return `value`, or `default` if the JSON object in `text` has no `field`. An explicit JSON null stays null.

    A parsed struct represents both cases as null, so the object's keys are checked only where `value` is null.
    """
    has_field = coalesce(array_contains(json_object_keys(text), field), lit(False))
    return coalesce(value, when(~has_field, default))


def append_string_field(text: Column, field: str, value: Column) -> Column:
    """Append a field to the JSON object in `text`, preserving the existing members verbatim."""
    members = _strip_whitespace(
        _strip_whitespace(text).substr(lit(2), length(_strip_whitespace(text)) - 2)
    )
    suffix = substr(to_json(struct(value.alias(field))), lit(2))
    return concat(lit("{"), concat_ws(",", nullif(members, lit("")), suffix))


def parse_list(text: Column, element_type: str) -> Column:
    """Parse a JSON array of `element_type` (a Spark type). Any other input returns an empty array."""
    is_array = _strip_whitespace(text).like("[%]") & _is_single_json_value(text)
    return coalesce(
        when(is_array, from_json(text, f"array<{element_type}>", _STRICT_JSON_OPTIONS)),
        array(),
    )


def format_number_list(numbers: Column) -> Column:
    """Serialize a numeric array as JSON formatted like `[7, 9]`. A null array becomes the string `null`."""
    json_array = concat(
        lit("["), array_join(numbers.cast("array<string>"), ", ", "null"), lit("]")
    )
    return coalesce(json_array, lit("null"))


def joined_names(text: Column) -> Column:
    """Join the non-empty names in a JSON array of `{id, name}` objects in order. Returns `''` if there are none."""
    return array_join(
        array_remove(parse_list(text, "struct<name:string>")["name"], ""),
        NAME_SEPARATOR,
    )
