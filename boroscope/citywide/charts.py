"""Build ordered, labelled data points for the report's charts, usable with any plotting tool."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, desc, inline, row_number

from boroscope.functions.labels import (
    hour_label,
    millions_label,
    month_label,
    thousands_label,
)
from boroscope.operators.columns import named_struct, union_by_name


def build_chart_points(
    requests: DataFrame, traffic: DataFrame, collisions: DataFrame
) -> DataFrame:
    """Return one row per ``series`` and ``position``, scanning each cleaned feed once."""
    # Both request series roll up these counts, so Spark computes the shuffle only once.
    request_counts = requests.groupBy("borough", "year", "month").count()
    borough = col("borough")
    total_complaints = F.sum("count").alias("complaints")
    collision_aggs = count("*").alias("collisions"), F.sum("persons_injured").alias(
        "injured"
    )
    return union_by_name(
        [
            _build_series(
                request_counts.groupBy(borough).agg(total_complaints),
                {"complaints_by_borough": "complaints"},
                label=borough,
                order=[desc("complaints"), borough],
            ),
            _build_series(
                request_counts.groupBy("year", "month").agg(total_complaints),
                {"monthly_complaints": "complaints"},
                label=month_label("year", "month"),
                order=["year", "month"],
            ),
            _build_series(
                collisions.groupBy(borough).agg(*collision_aggs),
                {
                    "collisions_by_borough": "collisions",
                    "injured_by_borough": "injured",
                },
                label=borough,
                order=[desc("collisions"), borough],
            ),
            _build_series(
                traffic.dropna(subset="hour")
                .groupBy("hour")
                .agg(F.sum("volume").alias("volume")),
                {"traffic_by_hour": "volume"},
                label=hour_label("hour"),
                order=["hour"],
                value_label=millions_label,
            ),
        ]
    )


def _build_series(
    df: DataFrame,
    column_by_series: dict[str, str],
    label: Column,
    order: Sequence[Column | str],
    value_label: Callable[[Column], Column] = thousands_label,
) -> DataFrame:
    """Unpivot ``df`` into chart series, using ``column_by_series`` to select each value column."""
    points = (
        named_struct(series=series, value=col(name))
        for series, name in column_by_series.items()
    )
    return df.select("*", inline(array(*points))).select(
        "series",
        row_number()
        .over(Window.partitionBy("series").orderBy(*order))
        .alias("position"),
        label.alias("label"),
        "value",
        value_label(col("value")).alias("value_label"),
    )
