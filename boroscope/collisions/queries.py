"""Collision queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from boroscope.collisions import hotspots, priorities, severity
from boroscope.collisions.backfill import backfill_boroughs
from boroscope.collisions.cleaning import COLLISION_CLEANER
from boroscope.plans.clean_tables import read_clean, run_cleaning
from boroscope.sources.feeds import COLLISIONS
from boroscope.sources.tables import read_table


def clean_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid, typed record of each collision in a known borough (all columns)."""
    return run_cleaning(
        COLLISION_CLEANER, read_table(spark, data_dir, COLLISIONS.table)
    )


def collision_severity_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count collisions, injuries and deaths per borough."""
    return severity.summarize_severity_by_borough(
        read_clean(spark, data_dir, COLLISIONS)
    )


def monthly_collision_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count collisions, injuries and deaths per calendar month."""
    return severity.compute_monthly_trend(read_clean(spark, data_dir, COLLISIONS))


def borough_safety_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute collisions per 100,000 residents for each borough; higher is worse."""
    population_df = read_table(spark, data_dir, "borough_population")
    return severity.safety_index(read_clean(spark, data_dir, COLLISIONS), population_df)


def contributing_factor_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each borough's contributing factors by collision count, with casualty totals."""
    return severity.rank_factors(read_clean(spark, data_dir, COLLISIONS))


def vehicle_pair_harm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of collisions with injuries for each pair of vehicle types."""
    return severity.compute_injury_rates_by_vehicle_pair(
        read_clean(spark, data_dir, COLLISIONS)
    )


def hotspot_corridors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 streets by collision count, among those with at least 50."""
    return hotspots.rank_corridors(read_clean(spark, data_dir, COLLISIONS))


def hotspot_intersections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 intersections by collision count in each borough."""
    return hotspots.rank_intersections(read_clean(spark, data_dir, COLLISIONS))


def collision_hotspot_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster adjacent grid cells with high collision counts into zones."""
    return hotspots.find_hotspot_zones(read_clean(spark, data_dir, COLLISIONS))


def high_injury_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the smallest set of streets covering half of each borough's casualties."""
    return priorities.high_injury_network(read_clean(spark, data_dir, COLLISIONS))


def emerging_collision_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the collision trend around each grid cell relative to the citywide trend."""
    return priorities.compute_cell_trends(read_clean(spark, data_dir, COLLISIONS))


def collision_borough_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill ZIP code and borough from coordinates for collisions without a known borough."""
    return backfill_boroughs(
        read_table(spark, data_dir, COLLISIONS.table),
        read_table(spark, data_dir, "zip_areas"),
    )
