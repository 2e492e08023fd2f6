"""Align traffic counts to a common quarter-hour time index."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    isnotnull,
    lit,
    pmod,
    timestamp_seconds,
    try_make_timestamp_ntz,
    unix_date,
    weekday,
    when,
)

from boroscope.functions.parsing import parse_integer
from boroscope.functions.utc import floor_div
from boroscope.operators.columns import with_non_null_columns

QUARTERS_PER_HOUR = 4
QUARTERS_PER_DAY = 96
SECONDS_PER_QUARTER = 900


def with_quarter(traffic: DataFrame) -> DataFrame:
    """Add ``quarter`` (quarter hours since the Unix epoch) and drop rows with an invalid time."""
    with_minute = traffic.withColumn("minute", parse_integer(col("mm")))
    return with_non_null_columns(with_minute, quarter=quarter_at(col("minute"))).drop(
        "minute"
    )


def quarter_at(minute: Column) -> Column:
    """Return quarter hours since the epoch at ``minute`` of the row's hour, or null if invalid."""
    year, hour = col("year"), col("hour")
    midnight = try_make_timestamp_ntz(year, "month", "day", lit(0), lit(0), lit(0))
    epoch_days = unix_date(midnight.cast("date")).cast("long")
    is_valid = year.between(1, 9999) & hour.between(0, 23) & minute.isin(0, 15, 30, 45)
    return when(
        is_valid,
        (epoch_days * 24 + hour) * QUARTERS_PER_HOUR + (minute / 15).cast("long"),
    )


def counter_readings(traffic: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the maximum reported ``volume`` per counter ``id`` and ``quarter``.

    Duplicates cannot change a maximum, so the input need not be deduplicated first. ``extra_aggs``
    are additional aggregate expressions computed over the same groups.
    """
    indexed_counts = with_quarter(traffic.filter(isnotnull("id")))
    return indexed_counts.groupBy("id", "quarter").agg(
        F.max("volume").alias("volume"), *extra_aggs
    )


def quarter_to_timestamp(quarter: Column) -> Column:
    """Convert a quarter-hour index to its start timestamp."""
    return timestamp_seconds(quarter * SECONDS_PER_QUARTER)


def quarter_to_date(quarter: Column) -> Column:
    """Convert a quarter-hour index to its date."""
    return date_from_unix_date(floor_div(quarter, QUARTERS_PER_DAY).cast("int"))


def quarter_to_hour(quarter: Column) -> Column:
    """Convert a quarter-hour index to its hour of day."""
    return (pmod(quarter, lit(QUARTERS_PER_DAY)) / QUARTERS_PER_HOUR).cast("int")


def is_weekend(quarter: Column) -> Column:
    """Return whether a quarter hour falls on a Saturday or Sunday."""
    return weekday(quarter_to_date(quarter)) >= 5
