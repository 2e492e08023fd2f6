"""Forecast each counter's 15-minute volume one hour ahead."""

import datetime

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expm1,
    greatest,
    least,
    lit,
    log1p,
    median,
    rint,
)

from boroscope.functions.arithmetic import clamp
from boroscope.operators.sequences import with_lookback_columns
from boroscope.traffic.readings import (
    QUARTERS_PER_DAY,
    QUARTERS_PER_HOUR,
    quarter_to_hour,
    quarter_to_timestamp,
)
from boroscope.workspace import materialize

HORIZON = QUARTERS_PER_HOUR
_LAGS = range(HORIZON, HORIZON + 6)
# Log-scale trends are binned at this width, with up to _TREND_STEPS bins on either side of zero.
_TREND_STEP, _TREND_STEPS = 0.2, 2
# Pseudo-count of zero-growth examples that shrinks each (hour, trend) group's growth toward zero.
_PRIOR_EXAMPLES = 5


def forecast_next_hour(readings: DataFrame, start_date: datetime.date) -> DataFrame:
    """Forecast every reading from ``start_date`` on whose counter also has one an hour earlier.

    A counter's level is the median of its last three known readings, which is robust to a spike.
    The forecast multiplies it by the median historical growth for the same hour of day and trend.
    This distinguishes a road with rising traffic at 07:00 from one without. Training uses only
    readings available an hour before ``start_date``.
    """

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            f"lag_{n}": F.max("volume").over(window.rangeBetween(-n, -n)) for n in _LAGS
        }

    # Backward-fill each missing lag from the next available reading.
    filled_lags = [
        coalesce(*(f"lag_{n}" for n in range(lag, HORIZON - 1, -1))) for lag in _LAGS
    ]
    level = log1p(_median(*filled_lags[:3]))
    previous_level = log1p(_median(*filled_lags[3:]))
    trend = clamp(
        rint((level - previous_level) / _TREND_STEP), -_TREND_STEPS, _TREND_STEPS
    )
    examples = materialize(
        with_lookback_columns(
            readings, ["id"], "quarter", max(_LAGS), build_lag_columns
        )
        .filter(filled_lags[0].isNotNull())
        .select(
            "id",
            "quarter",
            filled_lags[0].alias("earlier_volume"),
            col("volume").alias("actual_volume"),
            level.alias("level"),
            quarter_to_hour(col("quarter")).alias("hour"),
            trend.cast("int").alias("trend"),
        )
    )

    start_quarter = (start_date - datetime.date(1970, 1, 1)).days * QUARTERS_PER_DAY
    # Rounding to two decimals leaves at most a few thousand values, so the exact median is cheap.
    growth = rint((log1p("actual_volume") - col("level")) * 100) / 100
    num_examples = count("*")
    growth_lookup = (
        examples.filter(col("quarter") <= start_quarter - HORIZON)
        .groupBy("hour", "trend")
        .agg(
            (median(growth) * num_examples / (num_examples + _PRIOR_EXAMPLES)).alias(
                "growth"
            )
        )
    )
    predicted = expm1(col("level") + coalesce("growth", lit(0.0)))
    return (
        examples.filter(col("quarter") >= start_quarter)
        # Safe to broadcast: the lookup table has at most 24 * (2 * _TREND_STEPS + 1) rows.
        .join(broadcast(growth_lookup), ["hour", "trend"], "left").select(
            "id",
            quarter_to_timestamp(col("quarter")).alias("slot"),
            "earlier_volume",
            "actual_volume",
            greatest(predicted, lit(0.0)).alias("predicted_volume"),
        )
    )


def _median(a: Column, b: Column, c: Column) -> Column:
    return greatest(least(a, b), least(greatest(a, b), c))
