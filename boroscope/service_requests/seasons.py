"""Seasonality of service requests by complaint type."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    dayofmonth,
    explode,
    last_day,
    lit,
    make_date,
    sequence,
    when,
)

from boroscope.functions.arithmetic import sum_or_zero

_MONTHS, _HALF_YEAR = 12, 6


def seasonal_indices(requests: DataFrame) -> DataFrame:
    """Compute the seasonal index for each complaint type and month of the year.

    The index is the month's daily rate divided by its centred 12-month moving average, so growth is
    not mistaken for seasonality. An index of 1.5 is 50% above average. A month is included only if
    the city had requests in each of the six months on either side. Months with no requests of a type
    count as 0 without gap filling: each monthly count is exploded into the 13 windows that contain it.
    """
    monthly_counts = requests.groupBy("complaint_type", "year", "month").count()
    month_offset = col("shift")
    exploded_counts = monthly_counts.withColumn(
        "shift", explode(sequence(lit(-_HALF_YEAR), lit(_HALF_YEAR)))
    ).withColumn("centre", col("year") * _MONTHS + col("month") - 1 + month_offset)
    complete_windows = (
        exploded_counts.groupBy("centre")
        .agg(count_distinct("shift").alias("months"))
        .filter(col("months") == _MONTHS + 1)
    )

    rate = col("count") / dayofmonth(last_day(make_date("year", "month", lit(1))))
    weight = when(F.abs(month_offset) == _HALF_YEAR, 0.5).otherwise(1.0) / _MONTHS
    return (
        exploded_counts.join(complete_windows, "centre", "left_semi")
        .groupBy("complaint_type", (col("centre") % _MONTHS + 1).alias("month"))
        .agg(
            sum_or_zero(when(month_offset == 0, col("count"))).alias("requests"),
            (sum_or_zero(when(month_offset == 0, rate)) / F.sum(weight * rate)).alias(
                "seasonal_index"
            ),
        )
    )
