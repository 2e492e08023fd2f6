"""Detect surges in daily complaint volume."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    greatest,
    lit,
    sqrt,
)

from boroscope.functions.arithmetic import to_exact_decimal
from boroscope.functions.utc import epoch_day
from boroscope.workspace import materialize_with_metrics


def detect_daily_surges(
    requests: DataFrame,
    keys: Sequence[str] = ("borough", "complaint_type"),
    baseline_days: int = 28,
    min_score: int = 3,
) -> DataFrame:
    """Return the days on which a group of clean requests has a ``score`` of at least ``min_score``.

    The score is the z-score of the day's count against the preceding ``baseline_days``, with the
    standard deviation floored at 1. Days without requests count as 0, and days whose baseline would
    start before the first day of data are not scored. The threshold check uses exact integer
    arithmetic, so a score of exactly ``min_score`` always passes.
    """
    daily_counts, metrics = materialize_with_metrics(
        requests.groupBy(*keys, epoch_day("created_date").alias("day")).agg(
            F.count("*").alias("complaints")
        ),
        first_day=F.min("day"),
    )
    count = to_exact_decimal("complaints")
    days = baseline_days
    baseline_window = Window.partitionBy(*keys).orderBy("day").rangeBetween(-days, -1)
    rolling_sums = daily_counts.withColumns(
        {
            "total": to_exact_decimal(
                coalesce(F.sum("complaints").over(baseline_window), lit(0))
            ),
            "squares": coalesce(F.sum(count * count).over(baseline_window), lit(0)),
        }
    )

    # count - mean = scaled_excess / days, and variance = scaled_variance / (days * (days - 1)).
    scaled_excess = days * count - col("total")
    scaled_variance = days * col("squares") - col("total") * col("total")
    is_surge = (scaled_excess >= min_score * days) & (
        (days - 1) * scaled_excess * scaled_excess
        >= min_score**2 * days * scaled_variance
    )
    stddev = sqrt(scaled_variance.cast("double") / (days * (days - 1)))
    return rolling_sums.filter(
        is_surge & (col("day") >= lit(metrics["first_day"]) + days)
    ).select(
        *keys,
        date_from_unix_date("day").alias("day"),
        "complaints",
        (col("total").cast("double") / days).alias("baseline_mean"),
        stddev.alias("baseline_sd"),
        (scaled_excess.cast("double") / days / greatest(stddev, lit(1.0))).alias(
            "score"
        ),
    )
