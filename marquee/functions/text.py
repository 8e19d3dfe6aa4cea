"""Column expressions for titles, delimited name lists and numeric strings."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    lower,
    regexp_replace,
    split,
    transform,
    trim,
    when,
)

NAME_SEPARATOR = "|"


def is_non_empty(text: Column) -> Column:
    """Check that `text` is neither null nor empty. Never returns null."""
    return text.isNotNull() & (text != "")


def first_non_empty(preferred: Column, fallback: Column) -> Column:
    """Return `preferred`, or `fallback` unchanged if `preferred` is null or empty."""
    return when(preferred != "", preferred).otherwise(fallback)


def matches(text: Column, pattern: str) -> Column:
    """Check that `text` fully matches `pattern`. Unlike `$`, the end anchor does not allow a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_unsigned_int(text: Column) -> Column:
    """Parse one to nine digits as an int, otherwise return null. A plain cast would also accept signs and spaces."""
    return when(matches(text, "[0-9]{1,9}"), text.try_cast("int"))


def split_list(text: Column, separator: str = NAME_SEPARATOR) -> Column:
    """Split a delimited string without trimming or filtering its elements."""
    return split(text, re.escape(separator))


def split_names(text: Column, separator: str = NAME_SEPARATOR) -> Column:
    """Split a delimited string into trimmed, non-empty names. Duplicates are kept."""
    return array_remove(
        transform(split_list(text, separator), lambda name: trim(name)), ""
    )


def distinct_names(text: Column, separator: str = NAME_SEPARATOR) -> Column:
    """Return the result of `split_names` with duplicates removed."""
    return array_distinct(split_names(text, separator))


def comparable_name(text: Column) -> Column:
    """Normalize a name by lowercasing, trimming and collapsing repeated spaces. Accents are preserved."""
    return regexp_replace(trim(lower(text)), " {2,}", " ")
