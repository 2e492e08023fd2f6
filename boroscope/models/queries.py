"""Fit each model to the tables in a data directory, holding out 2024 to evaluate predictions."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from boroscope.models.demand import forecast_daily_requests
from boroscope.models.injury_risk import score_injury_risk
from boroscope.models.resolution_time import predict_resolution_hours
from boroscope.models.traffic_forecast import forecast_next_hour
from boroscope.models.traffic_profiles import cluster_profiles
from boroscope.plans.clean_tables import read_clean, read_readings
from boroscope.sources.feeds import COLLISIONS, REQUESTS

TEST_START_DATE = datetime.date(2024, 1, 1)
END_OF_QUARTER = datetime.date(2024, 3, 31)


def resolution_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a request's resolution time in hours from features known at filing."""
    return predict_resolution_hours(
        read_clean(spark, data_dir, REQUESTS), TEST_START_DATE.year
    )


def collision_injury_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a crash's injury probability from its time, location, vehicles and causes."""
    return score_injury_risk(
        read_clean(spark, data_dir, COLLISIONS), TEST_START_DATE.year
    )


def complaint_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each agency's daily number of requests for the coming quarter."""
    requests = read_clean(spark, data_dir, REQUESTS)
    return forecast_daily_requests(requests, TEST_START_DATE, END_OF_QUARTER)


def traffic_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each counter's 15-minute volume one hour ahead."""
    return forecast_next_hour(read_readings(spark, data_dir), TEST_START_DATE)


def traffic_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster traffic counters by daily volume profile, such as morning peak or nightlife."""
    return cluster_profiles(read_readings(spark, data_dir))
