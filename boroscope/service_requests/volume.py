"""Request volume by location, complaint type and time. All functions take clean requests."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    grouping_id,
    isnull,
    lit,
    rank,
    try_divide,
    when,
)

from boroscope.functions.arithmetic import sum_or_zero
from boroscope.functions.labels import WEEKDAYS, weekday_label
from boroscope.operators.columns import union_by_name
from boroscope.service_requests.resolution import plausible_hours

CUBE_DIMENSIONS = ("borough", "agency", "complaint_type", "year")


def volume_by_borough(requests: DataFrame) -> DataFrame:
    """Rank boroughs by request count; ties share a rank. The window holds one row per borough."""
    return (
        requests.groupBy("borough")
        .agg(count("*").alias("total_complaints"))
        .select(
            "*", rank().over(Window.orderBy(desc("total_complaints"))).alias("rank")
        )
        .orderBy("rank", "borough")
    )


def top_types(requests: DataFrame, n: int = 15) -> DataFrame:
    """Return the ``n`` most frequent complaint types, unnormalized; ties sort by name, nulls first."""
    type_counts = requests.groupBy("complaint_type").count()
    return type_counts.orderBy(desc("count"), "complaint_type").limit(n)


def monthly_trend(requests: DataFrame) -> DataFrame:
    """Count requests per calendar month of creation, in chronological order."""
    return _count_and_sort(requests, "year", "month")


def hourly_heatmap(requests: DataFrame) -> DataFrame:
    """Count requests per weekday and hour of creation, omitting combinations with no requests."""
    return _count_and_sort(requests, "day_of_week", "hour")


def _count_and_sort(requests: DataFrame, *keys: str) -> DataFrame:
    return requests.groupBy(*keys).count().orderBy(*keys)


def pivot_heatmap(heatmap: DataFrame) -> DataFrame:
    """Pivot ``hourly_heatmap`` output into a dense matrix of 7 weekdays by ``h00`` to ``h23``."""
    weekdays = heatmap.sparkSession.range(1, len(WEEKDAYS) + 1, numPartitions=1)
    hour_columns = (
        sum_or_zero(when(col("hour") == hour, col("count"))).alias(f"h{hour:02d}")
        for hour in range(24)
    )
    return (
        union_by_name(
            [heatmap, weekdays.select(col("id").cast("int").alias("day_of_week"))]
        )
        .groupBy("day_of_week", weekday_label(col("day_of_week")).alias("day_label"))
        .agg(*hour_columns)
        .orderBy("day_of_week")
    )


def year_over_year(requests: DataFrame) -> DataFrame:
    """Count monthly requests per borough and type, with year-over-year growth and borough share."""
    counts = requests.groupBy("borough", "complaint_type", "year", "month").agg(
        count("*").alias("complaints")
    )
    year_window = Window.partitionBy("borough", "month", "complaint_type").orderBy(
        "year"
    )
    previous_year = coalesce(
        F.sum("complaints").over(year_window.rangeBetween(-1, -1)), lit(0)
    )
    borough_total = F.sum("complaints").over(
        Window.partitionBy("borough", "month", "year")
    )
    return (
        counts.repartition("borough", "month")
        .withColumn("previous_year", previous_year)
        .withColumns(
            {
                "growth": try_divide("complaints", "previous_year") - 1,
                "borough_share": col("complaints") / borough_total,
            }
        )
    )


def dashboard_cube(requests: DataFrame) -> DataFrame:
    """Aggregate request metrics for every combination of dashboard filters.

    ``rolled_up`` is a bitmask of the rolled-up dimensions: 8 for borough, 4 for agency, 2 for type
    and 1 for year. Requests are pre-aggregated because the cube expands each input row into 16.
    """
    pre_aggregated = (
        requests.withColumn("hours", plausible_hours())
        .groupBy(*CUBE_DIMENSIONS, "zip_code")
        .agg(
            count("*").alias("requests"),
            count_if(isnull("closed_date")).alias("open_requests"),
            F.sum("hours").alias("hours"),
            count("hours").alias("resolved"),
        )
    )
    measures = {
        "requests": F.sum("requests"),
        "open_requests": F.sum("open_requests"),
        "zip_codes": count_distinct("zip_code"),
        "avg_hours": try_divide(F.sum("hours"), F.sum("resolved")),
    }
    return (
        pre_aggregated.cube(*CUBE_DIMENSIONS)
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            *(measure.alias(name) for name, measure in measures.items()),
        )
        .select("rolled_up", *CUBE_DIMENSIONS, *measures)
    )
