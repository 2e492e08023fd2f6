"""Collision frequency and severity metrics. All functions expect cleaned collisions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    when,
)

from boroscope.functions.arithmetic import (
    rounded_per_100k,
    rounded_ratio,
    sum_or_zero,
    wilson_interval,
)
from boroscope.functions.text import normalize_name
from boroscope.workspace import materialize

# Borough populations from the 2020 census, used when no population table is provided.
CENSUS_POPULATION = {
    "Manhattan": 1_694_251,
    "Brooklyn": 2_736_074,
    "Queens": 2_405_464,
    "Bronx": 1_472_654,
    "Staten Island": 495_747,
}


def summarize_severity_by_borough(collisions: DataFrame) -> DataFrame:
    """Count collisions, injuries and deaths per borough, ordered by descending collision count.

    The average excludes collisions with a null injury count.
    """
    rename_map = {name: f"total_{name}" for name in ("collisions", "injured", "killed")}
    return (
        _aggregate_casualties(collisions, "borough")
        .orderBy(desc("collisions"), "borough")
        .withColumn(
            "avg_injured_per_collision", rounded_ratio(col("injured"), col("known"), 3)
        )
        .withColumnsRenamed(rename_map)
        .drop("known")
    )


def compute_monthly_trend(collisions: DataFrame) -> DataFrame:
    """Count collisions, injuries and deaths per calendar month, in chronological order."""
    return (
        _aggregate_casualties(collisions, "year", "month")
        .drop("known")
        .orderBy("year", "month")
    )


def safety_index(collisions: DataFrame, population_df: DataFrame) -> DataFrame:
    """Compute collisions per 100,000 residents, highest first.

    Only boroughs whose names match exactly in both tables are included.
    """
    collision_count = col("collisions")
    return (
        _aggregate_casualties(collisions, "borough")
        .join(population_df, "borough")
        .select(
            "borough",
            collision_count.alias("total_collisions"),
            "population",
            rounded_per_100k(collision_count, col("population")).alias(
                "collisions_per_100k"
            ),
        )
        .orderBy(desc_nulls_last("collisions_per_100k"), "borough")
    )


def _aggregate_casualties(collisions: DataFrame, *group_cols: str) -> DataFrame:
    """Count collisions and sum casualties per group. A sum is null if all its inputs are null."""
    casualty_sums = (
        F.sum(f"persons_{outcome}").alias(outcome) for outcome in ("injured", "killed")
    )
    return collisions.groupBy(*group_cols).agg(
        count("*").alias("collisions"),
        *casualty_sums,
        count("persons_injured").alias("known"),
    )


def rank_factors(collisions: DataFrame) -> DataFrame:
    """Rank each borough's contributing factors, with their collision share and casualty totals.

    A collision counts once per distinct factor across its vehicles, and once more under a null
    factor, which yields the borough total in the same aggregation. Factors are free text, so the
    ranking window runs over the distinct collision counts rather than over every factor.
    """
    factor_array = array(
        lit(None),
        *(
            normalize_name(f"contributing_factor_vehicle_{vehicle}")
            for vehicle in (1, 2)
        ),
    )
    factors_df = materialize(
        collisions.withColumn("factor", explode(array_distinct(factor_array)))
        .groupBy("borough", "factor")
        .agg(
            count("*").alias("collisions"),
            sum_or_zero("persons_injured").alias("injured"),
            sum_or_zero("persons_killed").alias("killed"),
        )
    )
    borough_window = Window.partitionBy("borough")
    tie_count = col("tied")
    rank = (
        F.sum(tie_count).over(borough_window.orderBy(desc("collisions")))
        - tie_count
        + 1
    )
    tie_groups_df = (
        factors_df.groupBy("borough", "collisions")
        .agg(count("factor").alias("tied"))
        .withColumn(
            "share", col("collisions") / F.max("collisions").over(borough_window)
        )
        .withColumn("rank", rank.cast("int"))
    )
    ranked_df = factors_df.filter(isnotnull("factor")).join(
        tie_groups_df, ["borough", "collisions"]
    )
    return ranked_df.select(*factors_df.columns, "share", "rank")


def compute_injury_rates_by_vehicle_pair(collisions: DataFrame) -> DataFrame:
    """Compute the share of collisions with injuries for each pair of vehicle types.

    Pairs are unordered, and ``vehicle_b`` is null when only one type is reported. Collisions with
    a null injury count are excluded. The 95% Wilson interval shows which shares come from small
    samples.
    """
    first_type = col("first")
    second_type = col("second")
    injury_collision_count = col("with_injuries")
    collision_count = col("collisions")
    ci_lower, ci_upper = wilson_interval(injury_collision_count, collision_count)
    return (
        collisions.withColumns(
            {
                "first": normalize_name("vehicle_type_code1"),
                "second": normalize_name("vehicle_type_code2"),
            }
        )
        .groupBy(
            least(first_type, second_type).alias("vehicle_a"),
            when(
                first_type.isNotNull() & second_type.isNotNull(),
                greatest(first_type, second_type),
            ).alias("vehicle_b"),
        )
        .agg(
            count("persons_injured").alias("collisions"),
            count_if(col("persons_injured") > 0).alias("with_injuries"),
        )
        .filter(isnotnull("vehicle_a") & (collision_count > 0))
        .withColumns(
            {
                "injury_share": injury_collision_count / collision_count,
                "share_low": ci_lower,
                "share_high": ci_upper,
            }
        )
    )
