"""Parsing and normalization of the source system's date formats.

Dates are parsed as written and never converted through a timestamp, so neither a UTC offset in the
input nor the session time zone can shift them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    length,
    lit,
    regexp_replace,
    replace,
    struct,
    substring,
    substring_index,
    when,
)

from fundloom.functions.text import matches_fully

# The source uses the year 1900 as its null-date marker; the extract uses all zeros.
NULL_DATE_PREFIX = "1900"
NULL_DATE_SENTINEL = "00000000"

# Length of a timestamp with seven fractional-second digits. The last digit is ignored.
_OVERLONG_TIMESTAMP_LENGTH = 27

_YEAR = r"(?!0000)\d{4}"
_MONTH = r"(?:1[0-2]|0?[1-9])"
_DAY = r"(?:3[01]|[12]\d|0?[1-9])"
_TIME = r"T(?:2[0-3]|[01]?\d):[0-5]?\d:[0-5]?\d(?:\.\d{1,6})?"
_ZONE = r"(?:Z|[+-](?:2[0-3]|[01]\d):?[0-5]\d)"
_ISO = rf"{_YEAR}-{_MONTH}-{_DAY}(?:{_TIME}{_ZONE}?)?"

# (pattern, replacement) pairs that convert the other supported formats to year-month-day.
_ALTERNATE_DATE_FORMATS = (
    (rf"({_YEAR})({_MONTH})({_DAY})", "$1-$2-$3"),
    (rf"({_MONTH})/({_DAY})/({_YEAR})", "$3-$1-$2"),
    (rf"({_MONTH})/({_DAY})/(69|[7-9]\d)", "19$3-$1-$2"),
    (rf"({_MONTH})/({_DAY})/(\d\d)", "20$3-$1-$2"),
)


def parse_date(text: Column) -> Column:
    """Parse a date string, returning null for the null-date marker or an invalid date or time.

    Supported formats are yyyyMMdd (also six or seven digits, preferring a two-digit month),
    M/d/yyyy, M/d/yy (69-99 map to 19xx), yyyy-M-d, and yyyy-M-dTH:m:s with optional fractional
    seconds and UTC offset.
    """
    iso_date = when(text.startswith(NULL_DATE_PREFIX), None).when(
        matches_fully(_truncate_overlong_timestamp(text), _ISO),
        substring_index(text, "T", 1),
    )
    for pattern, replacement in _ALTERNATE_DATE_FORMATS:
        anchored = rf"\A{pattern}\z"
        iso_date = iso_date.when(
            text.rlike(anchored), regexp_replace(text, anchored, replacement)
        )
    return iso_date.try_cast("date")


def read_date(text: Column) -> Column:
    """Return a date struct containing the raw ``text`` and the parsed ``day``."""
    return struct(text.alias("text"), parse_date(text).alias("day"))


def parse_yyyymmdd(text: Column) -> Column:
    """Parse a strict yyyyMMdd string; null if invalid. The year 1900 is not treated as null."""
    parts = substring(text, 1, 4), substring(text, 5, 2), substring(text, 7, 2)
    return when(
        matches_fully(text, rf"{_YEAR}\d{{4}}"), concat_ws("-", *parts)
    ).try_cast("date")


def format_yyyymmdd(day: Column) -> Column:
    """Format a date as yyyyMMdd."""
    return replace(day.cast("string"), lit("-"))


def states_a_date(date: Column) -> Column:
    """Check whether a date struct has non-empty text (valid or not) other than the null marker."""
    return (date["text"] != "") & ~date["text"].startswith(NULL_DATE_PREFIX)


def normalised_date(date: Column) -> Column:
    """Format a date struct as yyyyMMdd; zeros for the null-date marker, null if unparseable."""
    is_null_date = date["text"].startswith(NULL_DATE_PREFIX)
    return when(is_null_date, NULL_DATE_SENTINEL).otherwise(
        format_yyyymmdd(date["day"])
    )


def classify_date_format(date: Column) -> Column:
    """Return the name of a date struct's input format, or the reason it has no parsed date."""
    text = date["text"]
    return (
        when(text.isNull(), "missing")
        .when(text == "", "empty")
        .when(text.startswith(NULL_DATE_PREFIX), "no_date")
        .when(date["day"].isNull(), "unreadable")
        .when(text.rlike(r"/\d{4}"), "slash_long")
        .when(text.contains("/"), "slash_short")
        .when(~text.contains("-"), "digits")
        .when(~text.contains("T"), "iso_day")
        .when(_truncate_overlong_timestamp(text).rlike(rf"{_ZONE}\z"), "iso_zoned")
        .otherwise("iso_time")
    )


def _truncate_overlong_timestamp(text: Column) -> Column:
    return when(
        length(text) == _OVERLONG_TIMESTAMP_LENGTH,
        substring(text, 1, _OVERLONG_TIMESTAMP_LENGTH - 1),
    ).otherwise(text)
