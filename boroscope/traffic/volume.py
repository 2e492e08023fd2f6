"""Traffic volume aggregations by location and time. All functions take cleaned traffic counts.

Null boroughs and null or out-of-range hours form their own groups, so that every result adds up
to the same grand total.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc

from boroscope.functions.arithmetic import rounded_ratio


def volume_by_borough_and_hour(traffic: DataFrame) -> DataFrame:
    """Return the mean and total volume per borough and hour of day."""
    return _aggregate_volume(traffic, "borough", "hour").orderBy("borough", "hour")


def yearly_trend(traffic: DataFrame) -> DataFrame:
    """Return the total volume per year and borough."""
    return (
        _aggregate_volume(traffic, "year", "borough")
        .drop("avg_volume")
        .orderBy("year", "borough")
    )


def peak_hours(traffic: DataFrame) -> DataFrame:
    """Return the citywide volume per hour of day, busiest first."""
    return (
        _aggregate_volume(traffic, "hour")
        .drop("avg_volume")
        .orderBy(desc("total_volume"), "hour")
    )


def _aggregate_volume(traffic: DataFrame, *group_keys: str) -> DataFrame:
    total = F.sum("volume")
    return traffic.groupBy(*group_keys).agg(
        rounded_ratio(total, count("*"), 1).alias("avg_volume"),
        total.alias("total_volume"),
    )
