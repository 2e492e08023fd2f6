"""Forecast each agency's daily number of requests."""

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    dayofweek,
    explode,
    floor,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    month,
    percentile,
    pmod,
    sequence,
    sqrt,
    weekofyear,
    when,
)

from boroscope.functions.utc import utc_date
from boroscope.operators.columns import named_struct
from boroscope.workspace import materialize

WEEKS = 52
# Each historical day also contributes, at lower weight, to this many weeks of the year either side.
_SEASONAL_WINDOW_RADIUS = 3
# Pseudo-count added to both observed and expected requests to shrink each factor toward 1.
_PRIOR_REQUESTS = 15


def forecast_daily_requests(
    requests: DataFrame, start_date: datetime.date, end_date: datetime.date
) -> DataFrame:
    """Return daily ``predicted_requests`` and ``actual_requests`` for each agency with history.

    An agency's rate is its mean over all earlier days with any requests citywide, multiplied by
    weekday and seasonal factors. Outliers such as storm days are capped first, since they do not
    recur on the same date. The forecast is the median of a Poisson distribution with that rate,
    which minimizes the expected absolute error.
    """
    daily_counts = materialize(
        requests.filter(isnotnull("agency"))
        .groupBy("agency", utc_date("created_date").alias("day"))
        .count()
    )
    history = daily_counts.filter(col("day") < start_date)

    upper_quartile = percentile("count", 0.75).over(
        Window.partitionBy("agency", month("day"))
    )
    demand = (
        history.withColumn(
            "damped", least("count", upper_quartile + 3 * sqrt(upper_quartile))
        )
        .select(
            "agency", "damped", inline(_weighted_day_types(_SEASONAL_WINDOW_RADIUS))
        )
        .groupBy("agency", "facet", "index")
        .agg(F.sum(col("damped") * col("weight")).alias("requests"))
    )
    exposure = (
        history.select("day")
        .distinct()
        .select(inline(_weighted_day_types(_SEASONAL_WINDOW_RADIUS)))
        .groupBy("facet", "index")
        .agg(F.sum("weight").alias("days"))
    )
    forecast_dates = explode(sequence(lit(start_date), lit(end_date)))
    forecast_grid = (
        history.select("agency").distinct().withColumn("day", forecast_dates)
    )

    def sum_for_facet(facet: str, measure: str) -> Column:
        return coalesce(F.sum(when(col("facet") == facet, col(measure))), lit(0.0))

    rate = mean = sum_for_facet("all", "requests") / sum_for_facet("all", "days")
    for facet in ("weekday", "season"):
        observed = sum_for_facet(facet, "requests")
        expected = mean * sum_for_facet(facet, "days")
        rate *= (observed + _PRIOR_REQUESTS) / (expected + _PRIOR_REQUESTS)
    poisson_median = greatest(floor(col("rate") + 1 / 3 - 0.02 / col("rate")), lit(0))
    return (
        forecast_grid.select("agency", "day", inline(_weighted_day_types(reach=0)))
        .join(exposure, ["facet", "index"], "left")
        .join(demand, ["agency", "facet", "index"], "left")
        .groupBy("agency", "day")
        .agg(rate.alias("rate"))
        .join(daily_counts, ["agency", "day"], "left")
        .select(
            "agency",
            "day",
            poisson_median.cast("double").alias("predicted_requests"),
            coalesce("count", lit(0)).alias("actual_requests"),
        )
    )


def _weighted_day_types(reach: int) -> Column:
    """Return the overall, weekday and seasonal groups that ``day`` contributes to, with weights."""
    weeks = (
        named_struct(
            facet="season",
            index=pmod(weekofyear("day") + shift, lit(WEEKS)),
            weight=1 - abs(shift) / (reach + 1),
        )
        for shift in range(-reach, reach + 1)
    )
    return array(
        named_struct(facet="all", index=0, weight=1.0),
        named_struct(facet="weekday", index=dayofweek("day"), weight=1.0),
        *weeks,
    )
