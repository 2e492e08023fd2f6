"""Infrastructure asset queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from boroscope.assets import faults, meters, signals
from boroscope.assets.register import parse_assets
from boroscope.plans.clean_tables import read_clean
from boroscope.sources.feeds import COLLISIONS, REQUESTS
from boroscope.sources.tables import read_table


def request_asset_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each fault report to a lamp, signal or water main."""
    requests = read_clean(spark, data_dir, REQUESTS)
    return faults.match_reports_to_assets(requests, _read_assets(spark, data_dir)).drop(
        "day"
    )


def asset_fault_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reported fault rates by asset type and installation decade."""
    return faults.compute_fault_rates(
        read_clean(spark, data_dir, REQUESTS), _read_assets(spark, data_dir)
    )


def asset_meter_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals in which an asset had zero, high or low usage, or missing readings."""
    readings = read_table(spark, data_dir, "asset_readings")
    return meters.detect_usage_anomalies(readings, _read_assets(spark, data_dir))


def metered_fault_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """List meter-detected faults with the time to the first resident report, if any."""
    matches = faults.match_reports_to_assets(
        read_clean(spark, data_dir, REQUESTS), _read_assets(spark, data_dir)
    )
    return faults.count_metered_fault_reports(
        asset_meter_anomalies(spark, data_dir), matches
    )


def signal_safety_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare crashes near each new signal in the year before and after, against the city trend."""
    collisions = read_clean(spark, data_dir, COLLISIONS)
    return signals.compare_crashes_before_after(
        _read_assets(spark, data_dir), collisions
    )


def _read_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_assets(read_table(spark, data_dir, "infrastructure_assets"))
