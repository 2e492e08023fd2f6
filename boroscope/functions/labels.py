"""Label formatting for chart axes and bars."""

from pyspark.sql import Column
from pyspark.sql.functions import format_number, format_string, get, lit, when

from boroscope.functions.arithmetic import rounded_ratio

# Ordered to match Spark's dayofweek, which is 1-based.
WEEKDAYS = ("Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat")


def weekday_label(day_of_week: Column) -> Column:
    """Format a ``dayofweek`` value as an abbreviated name, e.g. ``Sun``."""
    return get(lit(list(WEEKDAYS)), day_of_week - 1)


def month_label(year: Column | str, month: Column | str) -> Column:
    """Format a year and month, e.g. ``2024-03``."""
    return format_string("%d-%02d", year, month)


def hour_label(hour: Column | str) -> Column:
    """Format an hour of the day, e.g. ``07:00``."""
    return format_string("%02d:00", hour)


def thousands_label(value: Column | str) -> Column:
    """Format a number with thousands separators, e.g. ``12,345``."""
    return format_number(value, 0)


def millions_label(value: Column) -> Column:
    """Format a number in millions, e.g. ``0.4M``."""
    millions = rounded_ratio(value, lit(1_000_000), 1)
    return when(value.isNotNull(), format_string("%.1fM", millions))
