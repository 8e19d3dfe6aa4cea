"""Column expressions for dates and release years. All are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    date_sub,
    hour,
    lit,
    pmod,
    substring,
    timestamp_add,
    weekday,
)

from marquee.functions.text import parse_unsigned_int


def ntz_to_date(timestamp_col: str) -> Column:
    """Cast a `timestamp_ntz` column to a date."""
    return col(timestamp_col).cast("date")


def micros_to_utc_timestamp(microseconds: Column) -> Column:
    """Convert microseconds since the Unix epoch to a `timestamp_ntz` in UTC."""
    return timestamp_add(
        "MICROSECOND", microseconds, lit("1970-01-01").cast("timestamp_ntz")
    )


def hour_start(timestamp_col: str) -> Column:
    """Truncate a timestamp to the hour. Avoids `date_trunc`, which depends on the session time zone and DST."""
    return timestamp_add(
        "HOUR", hour(timestamp_col), ntz_to_date(timestamp_col).cast("timestamp_ntz")
    )


def week_start(day: Column) -> Column:
    """Return the Monday on or before `day`."""
    return date_sub(day, weekday(day))


def release_year(release_date: Column) -> Column:
    """Parse up to the first four characters as a year, returning null unless they are all digits."""
    return parse_unsigned_int(substring(release_date, 1, 4))


def release_decade(year: Column) -> Column:
    """Round a year down to the start of its decade."""
    return year - pmod(year, lit(10))


def decade_label(decade: Column) -> Column:
    """Format a decade as a label, e.g. 1990 as `1990s`."""
    return concat(decade.cast("string"), lit("s"))
