"""Compute exact percentiles without sorting an entire group in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, lit, struct, when

from boroscope.functions.utc import floor_div


def nearest_rank_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    percents: Mapping[str, int],
    band_width: float,
) -> DataFrame:
    """Return each group's ``count`` and the values at rank ceil(percent * count / 100).

    A histogram with buckets of ``band_width`` first locates the bucket containing each target
    rank. Only those buckets are then counted by distinct value. The windows run over a group's
    buckets or one bucket's distinct values, never the raw rows. ``df`` is scanned twice.
    """
    bucketed = df.select(
        struct(*keys).alias("group"),
        floor(col(column) / band_width).alias("band"),
        column,
    )
    group_window = Window.partitionBy("group")
    rank = floor_div(col("percent") * col("total") + 99, 100)
    target_buckets = (
        bucketed.groupBy("group", "band")
        .count()
        .withColumns(
            {
                "total": F.sum("count").over(group_window),
                "below": F.sum("count").over(group_window.orderBy("band"))
                - col("count"),
            }
        )
        .withColumn("percent", explode(lit(sorted(set(percents.values())))))
        .withColumn("rank_in_band", rank - col("below"))
        .filter(col("rank_in_band").between(1, col("count")))
        .select("group", "band", "total", "percent", "rank_in_band")
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy("group", "percent").orderBy(column)
    )
    percentile_columns = [
        F.min(when(col("percent") == percent, col(column))).alias(name)
        for name, percent in percents.items()
    ]
    return (
        bucketed.groupBy("group", "band", column)
        .count()
        .join(target_buckets, ["group", "band"])
        .withColumn("reached", cumulative_count)
        .filter(col("reached") >= col("rank_in_band"))
        .groupBy("group")
        .agg(F.max("total").alias("count"), *percentile_columns)
        .select("group.*", "count", *percents)
    )
