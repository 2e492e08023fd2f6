"""Traffic metrics per street segment, across all counters deployed there over the years."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    isnotnull,
    median,
    try_divide,
    when,
    year,
)

from boroscope.functions.text import canonicalize_borough, normalize_name
from boroscope.operators.columns import with_non_null_columns
from boroscope.traffic.readings import (
    quarter_to_date,
    quarter_to_hour,
    is_weekend,
    with_quarter,
)

SITE_KEYS = ("borough", "segment", "direction")
# Inclusive hour ranges of the weekday peak periods.
MORNING, EVENING = (6, 9), (16, 19)


def get_site_readings(traffic: DataFrame) -> DataFrame:
    """Return the maximum reported ``volume`` per segment, direction and ``quarter``.

    ``traffic`` must be validated and include ``segmentid``. The result is the input to the other
    functions in this module.
    """
    site_counts = with_non_null_columns(
        traffic,
        borough=canonicalize_borough("borough"),
        segment=normalize_name("segmentid"),
        direction=normalize_name("direction"),
    )
    return (
        with_quarter(site_counts)
        .groupBy(*SITE_KEYS, "quarter")
        .agg(F.max("volume").alias("volume"))
    )


def like_for_like_growth(readings: DataFrame) -> DataFrame:
    """Compute traffic ``growth`` per borough and year, using sites also counted the year before.

    Yearly totals mostly reflect the number of counters deployed and the size of their roads. Each
    site is therefore compared only with itself, for the same hour and day type (weekday or weekend),
    using the median to be robust to spikes. Each median covers at most four readings per day.
    """
    quarter = col("quarter")
    medians = readings.groupBy(
        *SITE_KEYS,
        is_weekend(quarter).alias("on_weekend"),
        quarter_to_hour(quarter).alias("hour"),
        year(quarter_to_date(quarter)).alias("year"),
    ).agg(median("volume").alias("volume"))
    year_window = Window.partitionBy(*SITE_KEYS, "on_weekend", "hour").orderBy("year")
    return (
        medians.withColumn(
            "before", F.max("volume").over(year_window.rangeBetween(-1, -1))
        )
        .filter(isnotnull("before"))
        .groupBy("borough", "year")
        .agg(
            count_distinct("segment", "direction").alias("sites"),
            count("*").alias("matched_hours"),
            (try_divide(F.sum("volume"), F.sum("before")) - 1).alias("growth"),
        )
    )


def directional_split(readings: DataFrame, tidal_share: float = 0.55) -> DataFrame:
    """Compute each two-way segment's share of weekday rush-hour traffic going in ``direction``.

    ``direction`` is ``NB`` or ``EB``. Only hours counted in both directions are included. A segment
    ``is_tidal`` if one direction carries at least ``tidal_share`` in the morning and the other does
    in the evening, which makes it a candidate for a reversible lane or timed signals.
    """
    direction = col("direction")
    hour = col("hour")
    volume = col("volume")
    axis = when(direction.isin("NB", "SB"), "NB").when(direction.isin("EB", "WB"), "EB")
    hourly_volumes = (
        readings.withColumns({"axis": axis, "hour": quarter_to_hour(col("quarter"))})
        .filter(
            ~is_weekend(col("quarter"))
            & (hour.between(*MORNING) | hour.between(*EVENING))
        )
        .groupBy("borough", "segment", "axis", "hour")
        .agg(
            avg(when(direction == col("axis"), volume)).alias("along"),
            avg(when(direction != col("axis"), volume)).alias("against"),
        )
        .dropna(subset=["along", "against"])
    )

    def compute_share(hour_range: tuple[int, int]) -> Column:
        forward_volume = when(hour.between(*hour_range), col("along"))
        return try_divide(F.sum(forward_volume), F.sum(forward_volume + col("against")))

    morning_share = col("morning_share")
    evening_share = col("evening_share")
    is_tidal = ((morning_share >= tidal_share) & (1 - evening_share >= tidal_share)) | (
        (1 - morning_share >= tidal_share) & (evening_share >= tidal_share)
    )
    return (
        hourly_volumes.groupBy("borough", "segment", col("axis").alias("direction"))
        .agg(
            compute_share(MORNING).alias("morning_share"),
            compute_share(EVENING).alias("evening_share"),
        )
        .withColumn("is_tidal", is_tidal.eqNullSafe(True))
    )
