"""Queries that combine several tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from boroscope.citywide import comparisons
from boroscope.citywide.charts import build_chart_points
from boroscope.citywide.defects import find_open_defects_near_crashes
from boroscope.citywide.streets import summarize_street_usage
from boroscope.collisions.priorities import excess_collisions
from boroscope.plans.clean_tables import read_clean, read_all_versions
from boroscope.sources.feeds import COLLISIONS, REQUESTS, TRAFFIC
from boroscope.sources.tables import read_table


def _read_all_feeds(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_clean(spark, data_dir, feed) for feed in (REQUESTS, TRAFFIC, COLLISIONS)
    ]


def _load_street_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return comparisons.aggregate_by_street(
        read_clean(spark, data_dir, COLLISIONS),
        read_clean(spark, data_dir, TRAFFIC, "street"),
    )


def borough_month_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize requests, crashes, traffic and per-capita rates by borough and month."""
    population = read_table(spark, data_dir, "borough_population")
    return comparisons.build_monthly_scorecard(
        *_read_all_feeds(spark, data_dir), population
    )


def corridor_collision_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each street's crash rate, normalized by traffic volume to adjust for exposure."""
    return comparisons.compute_corridor_rates(_load_street_totals(spark, data_dir))


def corridor_excess_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each street's excess crashes, allowing for traffic volume and random variation."""
    return excess_collisions(_load_street_totals(spark, data_dir))


def collision_risk_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute traffic-adjusted crash risk by borough and hour of day."""
    return comparisons.compute_hourly_risk(
        read_clean(spark, data_dir, TRAFFIC), read_clean(spark, data_dir, COLLISIONS)
    )


def traffic_incident_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each borough's crashes and requests with traffic across the hours of the week."""
    return comparisons.compute_weekly_correlation(*_read_all_feeds(spark, data_dir))


def collisions_near_open_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reported, unresolved road defects within 100 metres of each crash."""
    return find_open_defects_near_crashes(
        read_clean(spark, data_dir, COLLISIONS), read_clean(spark, data_dir, REQUESTS)
    )


def chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build ordered, labelled data points for the report's bar and line charts."""
    return build_chart_points(*_read_all_feeds(spark, data_dir))


def infrastructure_usage_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize traffic patterns, counter reliability and request surges for each street."""
    traffic = read_all_versions(spark, data_dir, TRAFFIC, "street")
    return summarize_street_usage(
        read_clean(spark, data_dir, REQUESTS, "incident_address"), traffic
    )
