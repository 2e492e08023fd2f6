"""Entry points that run each streaming job on all available input in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from boroscope.sources.feeds import COLLISIONS, REQUESTS, TRAFFIC
from boroscope.sources.tables import read_table, stream_table
from boroscope.streaming.boards import OpenRequestDashboard, SafetyIndexDashboard
from boroscope.streaming.ingest import LandingIngest
from boroscope.streaming.summaries import (
    ComplaintBursts,
    HourlyComplaints,
    RollingTraffic,
)
from boroscope.workspace import new_run_folder


def stream_landing_ingest(
    spark: SparkSession, data_dir: str, work_dir: str = ""
) -> DataFrame:
    """Cache landed records by feed, quarantine corrupt lines and return counts per file."""
    job = LandingIngest(spark, work_dir or new_run_folder(spark, "landing_ingest"))
    return job.catch_up(stream_table(spark, data_dir, "landing_lines"))


def stream_hourly_complaints(
    spark: SparkSession, data_dir: str, work_dir: str = ""
) -> DataFrame:
    """Count requests per borough and hour, and how many were published over a week late."""
    job = HourlyComplaints(
        spark, work_dir or new_run_folder(spark, "hourly_complaints")
    )
    return job.catch_up(stream_table(spark, data_dir, REQUESTS.table))


def stream_rolling_traffic(
    spark: SparkSession, data_dir: str, work_dir: str = ""
) -> DataFrame:
    """Aggregate traffic volume per borough over a one-hour sliding window."""
    job = RollingTraffic(spark, work_dir or new_run_folder(spark, "rolling_traffic"))
    return job.catch_up(stream_table(spark, data_dir, TRAFFIC.table))


def stream_complaint_bursts(
    spark: SparkSession, data_dir: str, work_dir: str = ""
) -> DataFrame:
    """Detect bursts of complaints with the same type and address."""
    job = ComplaintBursts(spark, work_dir or new_run_folder(spark, "complaint_bursts"))
    return job.catch_up(stream_table(spark, data_dir, REQUESTS.table))


def stream_open_requests(
    spark: SparkSession, data_dir: str, work_dir: str = ""
) -> DataFrame:
    """Update the open request dashboard as requests are closed, reopened and reassigned."""
    job = OpenRequestDashboard(
        spark, work_dir or new_run_folder(spark, "open_requests")
    )
    job.seed(read_table(spark, data_dir, REQUESTS.table))
    return job.catch_up(stream_table(spark, data_dir, "request_updates"))


def stream_safety_index(
    spark: SparkSession, data_dir: str, work_dir: str = ""
) -> DataFrame:
    """Update each borough's yearly collision rate from new and amended reports."""
    population_df = read_table(spark, data_dir, "borough_population")
    job = SafetyIndexDashboard(
        spark, work_dir or new_run_folder(spark, "safety_index"), population_df
    )
    return job.catch_up(stream_table(spark, data_dir, COLLISIONS.table))
