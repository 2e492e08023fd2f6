"""Find reported, unresolved road defects near crashes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, least, timestamp_seconds, unix_date, unix_micros

from boroscope.functions.parsing import parse_minute_of_day
from boroscope.functions.utc import MICROS_PER_MINUTE, MINUTES_PER_DAY, floor_div
from boroscope.operators.columns import with_non_null_columns
from boroscope.operators.nearby import count_nearby_intervals
from boroscope.operators.places import filter_valid_coordinates


def find_open_defects_near_crashes(
    collisions: DataFrame,
    requests: DataFrame,
    agency: str = "ROADS",
    radius_metres: float = 100,
    max_age_hours: int = 720,
) -> DataFrame:
    """Count open ``agency`` requests near each cleaned crash with a valid location and time.

    A request counts if it was created before the crash, at most ``max_age_hours`` earlier, and was
    still open at the time of the crash. Crash times have minute precision, so each request is
    converted to the interval of whole minutes during which it qualifies.
    """
    crash_day = unix_date("crash_date").cast("long")
    crashes = with_non_null_columns(
        filter_valid_coordinates(collisions),
        minute=crash_day * MINUTES_PER_DAY + parse_minute_of_day(col("crash_time")),
    )

    created_minute = floor_div(unix_micros("created_date"), MICROS_PER_MINUTE)
    last_open_minute = floor_div(unix_micros("closed_date") - 1, MICROS_PER_MINUTE)
    defects = with_non_null_columns(
        filter_valid_coordinates(requests.filter(col("agency") == agency)),
        first_minute=created_minute + 1,
        last_minute=least(created_minute + max_age_hours * 60, last_open_minute),
    )

    return count_nearby_intervals(
        crashes.select("row_id", "collision_id", "minute", "latitude", "longitude"),
        defects,
        radius_metres,
    ).select(
        "row_id",
        "collision_id",
        timestamp_seconds(col("minute") * 60).alias("crashed_at"),
        col("spells").alias("open_requests"),
        "nearest_metres",
    )
