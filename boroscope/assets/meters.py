"""Detect intervals of anomalous usage in asset meter readings.

Expected usage is an asset's own median, scaled by that day's median usage-to-median ratio across
assets of the same type. This controls for seasonality, weekday effects and extreme days, which
affect all assets of a type. Medians prevent the faults themselves from skewing the baseline.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    isnotnull,
    lag,
    lit,
    max_by,
    median,
    nullif,
    row_number,
    struct,
    unix_date,
    when,
)

from boroscope.functions.parsing import parse_date, parse_integer
from boroscope.operators.columns import named_struct, with_non_null_columns
from boroscope.operators.percentiles import nearest_rank_percentiles
from boroscope.workspace import materialize


def get_daily_usage(readings: DataFrame) -> DataFrame:
    """Return the latest parseable, non-negative ``usage`` per ``asset_id`` and ``day``."""
    parsed_readings = with_non_null_columns(
        readings, day=parse_date(col("reading_date")), usage=parse_integer(col("usage"))
    )
    latest_usage = max_by("usage", "row_id").alias("usage")
    return (
        parsed_readings.filter(col("usage") >= 0)
        .groupBy("asset_id", "day")
        .agg(latest_usage)
    )


def detect_usage_anomalies(
    readings: DataFrame, assets: DataFrame, threshold_factor: float = 1.5
) -> DataFrame:
    """Return actual and expected usage per asset and run of days with the same ``finding``.

    A day is ``dead`` if usage is zero, ``high`` or ``low`` if it deviates from the expected usage
    by more than ``threshold_factor``, and ``silent`` if it falls in a gap between two readings.
    Meters missing from the parsed ``assets`` are grouped under a null ``kind``. Per-asset window
    partitions hold at most one row per day.
    """
    asset_window = Window.partitionBy("asset_id")
    usage = col("usage")
    expected = col("expected")
    day = col("day")
    normalized_usage = materialize(
        get_daily_usage(readings)
        .join(assets.select("asset_id", "kind"), "asset_id", "left")
        .withColumn("level", median(nullif(usage, lit(0))).over(asset_window))
        .withColumns({"share": usage / col("level"), "peers": struct("kind", "day")})
    )
    peer_medians = nearest_rank_percentiles(
        normalized_usage.filter(usage > 0),
        ["peers"],
        "share",
        {"usual_share": 50},
        band_width=0.001,
    )
    finding = (
        when(usage == 0, "dead")
        .when(usage > threshold_factor * expected, "high")
        .when(threshold_factor * usage < expected, "low")
    )
    first_day = col("first_day")
    last_day = col("last_day")
    candidate_intervals = array(
        named_struct(finding="silent", first_day=col("previous") + 1, last_day=day - 1),
        named_struct(finding=finding, first_day=day, last_day=day),
    )
    finding_window = Window.partitionBy("asset_id", "finding").orderBy(first_day)
    has_reading = col("finding") != "silent"
    return (
        normalized_usage.join(peer_medians, "peers", "left")
        .withColumn("expected", col("level") * coalesce("usual_share", lit(1)))
        .withColumn("previous", lag(day).over(asset_window.orderBy(day)))
        .select("asset_id", "kind", usage, expected, inline(candidate_intervals))
        .filter(isnotnull("finding") & (first_day <= last_day))
        .withColumn("run", unix_date(first_day) - row_number().over(finding_window))
        .groupBy("asset_id", "kind", "finding", "run")
        .agg(
            F.min(first_day).alias("first_day"),
            F.max(last_day).alias("last_day"),
            F.sum(when(has_reading, usage)).alias("usage"),
            F.sum(when(has_reading, expected)).alias("expected_usage"),
        )
        .drop("run")
    )
