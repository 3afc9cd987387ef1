"""Strict timestamp parsing and date helpers.

Spark's built-in cast accepts date-only strings and assumes the session time zone when none is
given, so the format is validated first. Invalid input returns null and never raises an error.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    expr,
    floor,
    regexp_replace,
    trunc,
    unix_seconds,
    weekday,
    when,
)

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_OFFSET = r"(?:Z|[+-]\d\d(?::?\d\d)?)"
_INSTANT = rf"\A{_DATE}T\d\d:\d\d:\d\d(?:\.\d+)?{_OFFSET}\z"
_INSTANT_IN_MINUTES = rf"\A({_DATE}T\d\d:\d\d)({_OFFSET})\z"
_LOCAL_TIME = rf"\A{_DATE} \d\d:\d\d:\d\d\z"
_SECONDS_PER_DAY = 86_400


def parse_instant(col_name: str) -> Column:
    """Parse an ISO 8601 string ending in `Z` or an offset as a microsecond-precision timestamp."""
    text = col(col_name)
    with_seconds = when(text.rlike(_INSTANT), text).when(
        text.rlike(_INSTANT_IN_MINUTES),
        regexp_replace(text, _INSTANT_IN_MINUTES, "$1:00$2"),
    )
    return with_seconds.try_cast("timestamp")


def parse_local_time(col_name: str) -> Column:
    """Parse a `yyyy-MM-dd HH:mm:ss` string as a `timestamp_ntz`."""
    text = col(col_name)
    return when(text.rlike(_LOCAL_TIME), text).try_cast("timestamp_ntz")


def utc_day(ts: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(ts) / _SECONDS_PER_DAY).cast("int"))


def epoch_seconds(col_name: str) -> Column:
    """Convert a `timestamp_ntz`, interpreted as UTC, to Unix epoch seconds as an exact decimal."""
    return (col(col_name) - expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")).cast(
        "decimal(18,6)"
    )


def week_start(col_name: str) -> Column:
    """Return the Monday on or before a date."""
    return trunc(col_name, "week")


def iso_weekday(col_name: str) -> Column:
    """Return the ISO day of the week, from 1 (Monday) to 7 (Sunday)."""
    return weekday(col_name) + 1
