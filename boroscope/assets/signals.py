"""Estimate the effect of new traffic signals on nearby crashes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, struct, try_divide, unix_date, when

from boroscope.assets.register import is_in_service
from boroscope.functions.arithmetic import sum_or_zero
from boroscope.operators.columns import union_by_name, with_non_null_columns
from boroscope.operators.places import join_within_distance, filter_valid_coordinates
from boroscope.workspace import materialize, materialize_with_metrics


def compare_crashes_before_after(
    assets: DataFrame,
    collisions: DataFrame,
    radius_metres: float = 50,
    period_days: int = 365,
) -> DataFrame:
    """Count crashes within ``radius_metres`` of each new signal before and after installation.

    Each period lasts ``period_days``. ``expected_after`` is the earlier count scaled by the trend
    in the rest of the city, and a ``crash_ratio`` below 1 means fewer crashes than expected. A
    signal is included if it stayed in service through the second period and the crashes with valid
    coordinates span both periods.

    Expects parsed ``assets`` and cleaned ``collisions``. Collisions are pre-aggregated by location
    and day before the spatial join.
    """
    coord_cols = ["latitude", "longitude"]
    day = col("day")
    install_day = col("installed")
    crash_counts, date_bounds = materialize_with_metrics(
        filter_valid_coordinates(collisions)
        .groupBy(*coord_cols, unix_date("crash_date").alias("day"))
        .count(),
        earliest=F.min(day) + period_days,
        latest=F.max(day) - period_days,
    )
    signals = materialize(
        with_non_null_columns(
            filter_valid_coordinates(assets.filter(col("kind") == "SIGNAL")),
            installed=unix_date("installed_date"),
            site=struct(*coord_cols),
        )
        .filter(install_day.between(date_bounds["earliest"], date_bounds["latest"]))
        .filter(is_in_service(date_add("installed_date", period_days)))
    )
    sites = signals.select("site", *coord_cols, install_day).distinct()
    nearby_counts = (
        join_within_distance(crash_counts, sites, radius_metres)
        .filter(F.abs(day - install_day) <= period_days)
        .groupBy("site", "installed")
        .agg(
            F.sum(when(day < install_day, col("count"))).alias("crashes_before"),
            F.sum(when(day > install_day, col("count"))).alias("crashes_after"),
        )
    )

    crashes_before = col("crashes_before")
    crashes_after = col("crashes_after")
    rest_of_city_after = (col("city_after") - crashes_after).cast("double")
    expected_after = try_divide(
        crashes_before * rest_of_city_after, col("city_before") - crashes_before
    )
    return (
        signals.join(nearby_counts, ["site", "installed"], "left")
        .fillna(0, ["crashes_before", "crashes_after"])
        .join(_compute_city_totals(crash_counts, signals, period_days), "installed")
        .select(
            "asset_id",
            "installed_date",
            crashes_before,
            crashes_after,
            expected_after.alias("expected_after"),
            try_divide(crashes_after, expected_after).alias("crash_ratio"),
        )
    )


def _compute_city_totals(
    crash_counts: DataFrame, signals: DataFrame, period_days: int
) -> DataFrame:
    """Sum citywide crashes over the ``period_days`` before and after each day.

    The window is unpartitioned but processes only one row per day.
    """
    day_window = Window.orderBy("day")
    return (
        union_by_name([crash_counts, signals.select(col("installed").alias("day"))])
        .groupBy("day")
        .agg(sum_or_zero("count").alias("count"))
        .select(
            col("day").alias("installed"),
            F.sum("count")
            .over(day_window.rangeBetween(-period_days, -1))
            .alias("city_before"),
            F.sum("count")
            .over(day_window.rangeBetween(1, period_days))
            .alias("city_after"),
        )
        .fillna(0)
    )
