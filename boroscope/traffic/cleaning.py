"""Cleaning rules for traffic counts."""

from pyspark.sql import Column

from boroscope.functions.parsing import parse_integer
from boroscope.functions.text import title_case
from boroscope.operators.cleaning import FieldCheck, Cleaner, TypedField
from boroscope.sources.feeds import TRAFFIC


class TrafficCleaner(Cleaner):
    """Keeps traffic counts with a year and a non-negative volume, and drops exact duplicates.

    Counts are unversioned, so a correction does not replace the original row. Raw columns are
    preserved, and ``volume``, ``year``, ``month``, ``day``, ``hour`` and ``borough`` are added.
    """

    feed_name = TRAFFIC.name
    mandatory = ("vol", "yr", "m", "d", "hh", "boro")
    kept = (
        "id",
        "yr",
        "m",
        "d",
        "hh",
        "mm",
        "vol",
        "boro",
        "direction",
        "fromst",
        "tost",
    )
    typed = {
        "vol": TypedField("volume", parse_integer),
        "yr": TypedField("year", parse_integer),
        "m": TypedField("month", parse_integer),
        "d": TypedField("day", parse_integer),
        "hh": TypedField("hour", parse_integer),
    }
    checks = (
        FieldCheck("vol", lambda volume: volume >= 0, "negative"),
        FieldCheck("yr"),
    )
    borough_field = "boro"

    def borough(self, raw_col: Column) -> Column:
        return title_case(raw_col)


TRAFFIC_CLEANER = TrafficCleaner()
