"""Parse raw strings as timestamps, dates, times of day, integers and doubles.

Malformed input parses to null, and surrounding ASCII whitespace is ignored. Every cast is guarded
by a format check because Spark's casts are too permissive: ``12:30`` would become a timestamp on
the current date, ``2024`` a date, and ``NaN`` or ``12d`` a number.
"""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    current_timezone,
    lit,
    ltrim,
    octet_length,
    substring_index,
    when,
)

WHITE_SPACE = " \t\n\x0b\f\r"

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_DATETIME_MINUTES_PATTERN = rf"{_DATE_PATTERN}[T ]\d\d:\d\d"
_DATETIME_SECONDS_PATTERN = rf"{_DATETIME_MINUTES_PATTERN}:\d\d(?:\.\d+)?"
_DECIMAL_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)"

# Accepted formats, most common first, each with the suffix that makes it a full zoned timestamp.
_TIMESTAMP_FORMATS = (
    (_DATETIME_SECONDS_PATTERN, "Z"),
    (rf"{_DATETIME_SECONDS_PATTERN}(?:Z|[+-]\d\d:\d\d)", ""),
    (_DATETIME_MINUTES_PATTERN, ":00Z"),
    (_DATE_PATTERN, "T00:00:00Z"),
)
_UTC_NAMES = ("UTC", "Etc/UTC", "GMT")


def _matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"^\s*+(?:{pattern})\s*+\z")


def is_blank(text: Column) -> Column:
    """Check whether the text is empty or contains only whitespace."""
    return _matches_pattern(text, "")


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO date with optional time and zone offset as a timestamp, defaulting to UTC."""
    matched_suffix = coalesce(
        *(
            when(_matches_pattern(text, pattern), suffix)
            for pattern, suffix in _TIMESTAMP_FORMATS
        )
    )
    normalized = concat(btrim(text, lit(WHITE_SPACE)), matched_suffix)
    # Zone parsing is the slow part of the cast, so skip it when the session is already in UTC.
    can_cast_directly = current_timezone().isin(*_UTC_NAMES) & _matches_pattern(
        text, _DATETIME_SECONDS_PATTERN
    )
    return (
        when(can_cast_directly, text.cast("string"))
        .otherwise(normalized)
        .try_cast("timestamp")
    )


def parse_date(text: Column) -> Column:
    """Parse an ISO date, ignoring anything after a ``T`` or space separator."""
    return when(
        _matches_pattern(text, rf"{_DATE_PATTERN}(?s:[T ].*)?"),
        text.cast("string").try_cast("date"),
    )


def parse_minute_of_day(text: Column) -> Column:
    """Parse ``H:MM`` or ``HH:MM`` as minutes since midnight."""
    hours, minutes = (
        substring_index(text, ":", index).try_cast("int") for index in (1, -1)
    )
    return when(
        _matches_pattern(text, r"(?:[01]?\d|2[0-3]):[0-5]\d"), hours * 60 + minutes
    )


def parse_integer(text: Column) -> Column:
    """Parse a decimal with no exponent as a 32-bit int, truncated toward zero; null on overflow."""
    # Fast path: nearly all values are plain digits, which ltrim detects twice as fast as a regex.
    is_digits = (octet_length(text) > 0) & (ltrim(text, lit(string.digits)) == "")
    return (
        when(is_digits, text.try_cast("int"))
        .when(
            _matches_pattern(text, r"[+-]?\d++\.?\d*+"),
            substring_index(text, ".", 1).try_cast("int"),
        )
        .when(_matches_pattern(text, _DECIMAL_PATTERN), 0)
    )


def parse_double(text: Column) -> Column:
    """Parse a decimal with an optional exponent as a finite double."""
    value = text.try_cast("double")
    is_bounded_decimal = _matches_pattern(text, r"[+-]?\d{1,99}+(?:\.\d*+)?")
    is_finite = _matches_pattern(text, rf"{_DECIMAL_PATTERN}(?:[eE][+-]?\d+)?") & (
        F.abs(value) < float("inf")
    )
    return when(is_bounded_decimal | is_finite, value)
