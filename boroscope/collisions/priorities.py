"""Identify priority locations for road safety improvements."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    greatest,
    isnotnull,
    lit,
    row_number,
    sqrt,
    try_divide,
    when,
)

from boroscope.functions.geo import map_cell
from boroscope.functions.text import canonicalize_borough, normalize_name
from boroscope.operators.columns import with_non_null_columns
from boroscope.operators.places import filter_valid_coordinates
from boroscope.workspace import materialize, materialize_with_metrics


def high_injury_network(collisions: DataFrame, target_share: float = 0.5) -> DataFrame:
    """Return the smallest set of streets covering ``target_share`` of each borough's casualties.

    Expects cleaned collisions and excludes those without a street. Ties on casualties are broken
    by collision count, then street name. The running total needs only one row per distinct
    casualty count, and there are fewer of those than the square root of twice their sum.
    """
    injured, killed = (
        greatest(f"persons_{outcome}", lit(0)) for outcome in ("injured", "killed")
    )
    streets_df = materialize(
        with_non_null_columns(collisions, street=normalize_name("on_street_name"))
        .groupBy(canonicalize_borough("borough").alias("borough"), "street")
        .agg(
            count("*").alias("collisions"),
            (F.sum(injured) + F.sum(killed)).alias("casualties"),
        )
    )
    borough_window = Window.partitionBy("borough")
    cumulative_window = borough_window.orderBy(desc("casualties"))
    tie_count = col("count")
    group_casualties = col("count") * col("casualties")
    tie_groups_df = (
        streets_df.groupBy("borough", "casualties")
        .count()
        .withColumns(
            {
                "worse_streets": F.sum(tie_count).over(cumulative_window) - tie_count,
                "on_worse_streets": F.sum(group_casualties).over(cumulative_window)
                - group_casualties,
                "total": F.sum(group_casualties).over(borough_window),
            }
        )
        .filter(col("on_worse_streets") < target_share * col("total"))
    )
    tiebreak_window = Window.partitionBy("borough", "casualties").orderBy(
        desc("collisions"), "street"
    )
    cumulative_casualties = col("on_worse_streets") + col("place") * col("casualties")
    return (
        streets_df.join(tie_groups_df, ["borough", "casualties"])
        .withColumn("place", row_number().over(tiebreak_window))
        .filter(cumulative_casualties - col("casualties") < target_share * col("total"))
        .select(
            *streets_df.columns,
            (col("worse_streets") + col("place")).alias("rank"),
            (cumulative_casualties / col("total")).alias("cumulative_share"),
        )
    )


def excess_collisions(streets_df: DataFrame) -> DataFrame:
    """Estimate collisions above the volume-based prediction for each street with measured traffic.

    ``streets_df`` has ``borough``, ``street``, ``collisions`` and ``daily_volume``. The prediction
    is the borough's collisions per vehicle times the street's volume. Raw rates are dominated by
    low-volume streets with a single collision, so the observed count is shrunk toward the
    prediction (empirical Bayes). Shrinkage is stronger in boroughs with less overdispersion.
    """
    measured_df = materialize(streets_df.filter(col("daily_volume") > 0))
    observed = col("collisions").cast("double")
    volume = col("daily_volume")
    rate = F.sum(observed) / F.sum(volume)
    sum_squared_predictions = rate * rate * F.sum(volume * volume)
    sum_squared_errors = (
        F.sum(observed * observed)
        - 2 * rate * F.sum(observed * volume)
        + sum_squared_predictions
    )
    dispersion = try_divide(
        sum_squared_errors - F.sum(observed), sum_squared_predictions
    )
    borough_stats_df = measured_df.groupBy("borough").agg(
        rate.alias("rate"), greatest(dispersion, lit(0.0)).alias("dispersion")
    )

    predicted = col("rate") * volume
    observed_weight = 1 - 1 / (1 + col("dispersion") * predicted)
    return measured_df.join(borough_stats_df, "borough").select(
        "borough",
        "street",
        "collisions",
        "daily_volume",
        predicted.alias("predicted_collisions"),
        (observed_weight * (observed - predicted)).alias("excess_collisions"),
    )


def compute_cell_trends(
    collisions: DataFrame, min_collisions: int = 30, min_score: float = 3
) -> DataFrame:
    """Classify each grid cell as ``rising``, ``falling`` or ``steady`` relative to the city trend.

    Each cell is scored over its 3x3 neighbourhood, which needs at least ``min_collisions`` cleaned
    collisions. ``trend_score`` is a rank-sum z-score: how many standard deviations later their
    months are than those of a citywide sample of the same size. Ranks make the score robust to
    mistyped years and control for citywide trends and seasonality.
    """
    counts_df, city_metrics = materialize_with_metrics(
        filter_valid_coordinates(collisions)
        .groupBy(*map_cell(), "year", "month")
        .count(),
        crashes=F.sum("count"),
    )
    collision_count = col("count")
    total_count = lit(city_metrics["crashes"])
    month_window = Window.orderBy("year", "month")
    centred_rank = (
        F.sum(collision_count).over(month_window) - collision_count / 2
    ) / total_count - 0.5
    month_ranks_df, rank_metrics = materialize_with_metrics(
        counts_df.groupBy("year", "month")
        .agg(F.sum(collision_count).alias("count"))
        .withColumn("lateness", centred_rank),
        variance=F.sum(collision_count * F.pow("lateness", 2)) / total_count,
    )

    offsets = lit([-1, 0, 1])
    dy = col("north")
    dx = col("east")
    neighbourhoods_df = (
        counts_df.join(month_ranks_df.drop("count"), ["year", "month"])
        .groupBy("cell_y", "cell_x")
        .agg(
            F.sum(collision_count).alias("count"),
            F.sum(collision_count * col("lateness")).alias("lateness"),
        )
        .withColumn("north", explode(offsets))
        .withColumn("east", explode(offsets))
        .withColumns({"cell_y": col("cell_y") + dy, "cell_x": col("cell_x") + dx})
        .groupBy("cell_y", "cell_x")
        .agg(
            F.sum(when((dy == 0) & (dx == 0), collision_count)).alias("collisions"),
            F.sum(collision_count).alias("nearby_collisions"),
            F.sum("lateness").alias("lateness"),
        )
    )
    nearby_count = col("nearby_collisions")
    score = col("trend_score")
    variance = (
        nearby_count
        * try_divide(total_count - nearby_count, total_count - 1)
        * rank_metrics["variance"]
    )
    trend = when(score >= min_score, "rising").when(score <= -min_score, "falling")
    return (
        neighbourhoods_df.filter(
            isnotnull("collisions") & (nearby_count >= min_collisions)
        )
        .withColumn("trend_score", try_divide("lateness", sqrt(variance)))
        .withColumn("trend", trend.otherwise("steady"))
        .drop("lateness")
    )
