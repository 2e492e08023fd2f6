"""Traffic queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from boroscope.plans.clean_tables import (
    read_clean,
    read_readings,
    read_all_versions,
    run_cleaning,
)
from boroscope.sources.feeds import TRAFFIC
from boroscope.sources.tables import read_table
from boroscope.traffic import counters, segments, volume
from boroscope.traffic.cleaning import TRAFFIC_CLEANER
from boroscope.traffic.expansion import expand_short_counts


def clean_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid, typed traffic counts with exact duplicates removed."""
    return run_cleaning(TRAFFIC_CLEANER, read_table(spark, data_dir, TRAFFIC.table))


def traffic_by_borough_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean and total volume per borough and hour of day."""
    return volume.volume_by_borough_and_hour(read_clean(spark, data_dir, TRAFFIC))


def yearly_traffic_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total volume per year and borough."""
    return volume.yearly_trend(read_clean(spark, data_dir, TRAFFIC))


def peak_traffic_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours of the day, ordered by citywide volume."""
    return volume.peak_hours(read_clean(spark, data_dir, TRAFFIC))


def counter_daily_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each counter's daily volume and peak rolling hour."""
    return counters.daily_traffic(read_readings(spark, data_dir))


def traffic_series_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each counter's quarter-hour series, with gaps of up to two hours interpolated."""
    return counters.interpolate_short_gaps(read_readings(spark, data_dir))


def traffic_count_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings that are outliers for their counter and hour of day."""
    return counters.detect_outliers(read_readings(spark, data_dir))


def counter_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals in which a counter reported no data or was stuck at zero."""
    return counters.detect_outages(read_readings(spark, data_dir))


def short_count_expansion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each counter's daily volume using hour-of-day factors shared by all counters."""
    return expand_short_counts(read_readings(spark, data_dir))


def matched_traffic_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return year-over-year traffic growth per borough, using segments counted in both years."""
    return segments.like_for_like_growth(_read_site_readings(spark, data_dir))


def directional_traffic_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each two-way segment's rush-hour split and whether its peak direction reverses."""
    return segments.directional_split(_read_site_readings(spark, data_dir))


def _read_site_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments.get_site_readings(
        read_all_versions(spark, data_dir, TRAFFIC, "segmentid")
    )
