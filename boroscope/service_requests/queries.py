"""Service-request queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from boroscope.plans.clean_tables import read_clean, read_all_versions, run_cleaning
from boroscope.service_requests import (
    addresses,
    history,
    places,
    resolution,
    volume,
    workload,
)
from boroscope.service_requests.cleaning import EXPORT_SCHEMA, REQUEST_CLEANER
from boroscope.service_requests.incidents import group_incidents
from boroscope.service_requests.nowcast import nowcast_daily_requests
from boroscope.service_requests.outcomes import top_resolution_sentences
from boroscope.service_requests.register import RequestStore, compare_monthly_counts
from boroscope.service_requests.seasons import seasonal_indices
from boroscope.service_requests.surges import detect_daily_surges
from boroscope.service_requests.survival import open_share_by_age
from boroscope.sources.feeds import REQUESTS
from boroscope.sources.landing import RAW_LINE_COLUMN, parse_lines, filter_valid_records
from boroscope.sources.store import Table
from boroscope.sources.tables import read_table
from boroscope.workspace import new_run_folder


def clean_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid version of each request, typed, with date parts and hours to close."""
    return run_cleaning(REQUEST_CLEANER, read_table(spark, data_dir, REQUESTS.table))


def clean_request_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean a landed request export that uses headers as column names and lacks some columns."""
    lines = read_table(spark, data_dir, "landing_lines").filter(
        col("feed") == "requests_export"
    )
    records = filter_valid_records(
        parse_lines(lines.select(RAW_LINE_COLUMN), EXPORT_SCHEMA)
    )
    return run_cleaning(REQUEST_CLEANER, records)


def complaint_volume_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank boroughs by request count."""
    return volume.volume_by_borough(read_clean(spark, data_dir, REQUESTS))


def top_complaint_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 most frequent complaint types."""
    return volume.top_types(read_clean(spark, data_dir, REQUESTS))


def monthly_complaint_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per calendar month."""
    return volume.monthly_trend(read_clean(spark, data_dir, REQUESTS))


def hourly_complaint_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per weekday and hour of day."""
    return volume.hourly_heatmap(read_clean(spark, data_dir, REQUESTS))


def complaint_heatmap_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot request counts into a dense heatmap matrix of 7 weekdays by 24 hours."""
    return volume.pivot_heatmap(hourly_complaint_heatmap(spark, data_dir))


def complaint_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year growth in monthly requests per borough and complaint type."""
    return volume.year_over_year(read_clean(spark, data_dir, REQUESTS))


def complaint_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seasonal index for each complaint type and month of the year."""
    return seasonal_indices(read_clean(spark, data_dir, REQUESTS))


def recent_request_nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate final request counts for the last 90 days, correcting for publication lag."""
    return nowcast_daily_requests(
        read_all_versions(spark, data_dir, REQUESTS, "published_at")
    )


def request_dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate request metrics for every combination of borough, agency, type and year filters."""
    return volume.dashboard_cube(read_clean(spark, data_dir, REQUESTS))


def resolution_time_by_agency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean resolution hours per agency and borough."""
    return resolution.mean_by_agency(read_clean(spark, data_dir, REQUESTS))


def resolution_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact p50, p90 and p99 resolution hours per agency and borough."""
    return resolution.percentiles_by_agency(read_clean(spark, data_dir, REQUESTS))


def approx_resolution_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate p50, p90 and p99 resolution hours per complaint type."""
    return resolution.estimated_quantiles_by_type(read_clean(spark, data_dir, REQUESTS))


def resolution_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each agency's request survival curve, treating open requests as censored."""
    return open_share_by_age(read_clean(spark, data_dir, REQUESTS, "published_at"))


def resolution_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most frequent sentences in each agency's resolution descriptions."""
    return top_resolution_sentences(
        read_clean(spark, data_dir, REQUESTS, "resolution_description")
    )


def request_hotspot_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 grid cells with the most requests in each borough."""
    return places.find_hotspot_cells(read_clean(spark, data_dir, REQUESTS))


def zip_complaint_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute requests per 100,000 residents by ZIP area, plus a row for unmatched requests."""
    zip_areas = read_table(spark, data_dir, "zip_areas")
    return places.request_rates_by_zip(read_clean(spark, data_dir, REQUESTS), zip_areas)


def zip_service_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each ZIP area's resolution time with the rest of the city, adjusting for type mix."""
    zip_areas = read_table(spark, data_dir, "zip_areas")
    return places.compare_resolution_times_by_zip(
        read_clean(spark, data_dir, REQUESTS), zip_areas
    )


def request_location_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing coordinates from other requests at the same address."""
    return addresses.impute_coordinates(
        read_clean(spark, data_dir, REQUESTS, "incident_address")
    )


def repeat_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each request as the first at its address, a duplicate, a recurrence or new."""
    return addresses.link_repeat_requests(
        read_clean(spark, data_dir, REQUESTS, "incident_address")
    )


def approx_chronic_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find addresses that account for more than 0.1% of all requests."""
    return addresses.find_frequent_addresses(
        read_clean(spark, data_dir, REQUESTS, "incident_address")
    )


def approx_distinct_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per borough and month, then estimate distinct addresses from the sketches."""
    requests = read_clean(spark, data_dir, REQUESTS, "incident_address")
    table = Table(spark, new_run_folder(spark, "address_sketches"))
    sketches = table.replace(addresses.build_monthly_address_sketches(requests))
    return addresses.estimate_distinct_addresses(sketches)


def open_request_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each agency's daily opened, closed and backlog counts."""
    return workload.daily_backlog(read_clean(spark, data_dir, REQUESTS))


def request_load_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the agency backlog and trailing 7-day ZIP volume as of each request's creation."""
    return workload.build_workload_features(read_clean(spark, data_dir, REQUESTS))


def daily_complaint_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect daily surges per borough and complaint type against a trailing four-week baseline."""
    return detect_daily_surges(read_clean(spark, data_dir, REQUESTS))


def request_incident_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster requests of the same type that are close in space and time into incidents."""
    return group_incidents(read_clean(spark, data_dir, REQUESTS))


def request_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each request's status and agency history from all its published versions."""
    return history.build_status_history(*_read_deliveries(spark, data_dir))


def agency_handoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count handoffs between each pair of agencies and compute the mean hours to hand off."""
    return history.handoffs(*_read_deliveries(spark, data_dir))


def request_upsert(spark: SparkSession, data_dir: str, work_dir: str = "") -> DataFrame:
    """Store the clean requests, upsert later deliveries and return rows with their change type."""
    store = RequestStore(spark, work_dir or new_run_folder(spark, "request_register"))
    initial_load, updates = _read_deliveries(spark, data_dir)
    store.seed(initial_load)
    store.merge(updates)
    return store.requests.read_with_change().select(
        "unique_key",
        "row_id",
        "created_date",
        "closed_date",
        "agency",
        "complaint_type",
        "status",
        "borough",
        "year",
        "month",
        "resolution_hours",
        "change",
    )


def monthly_trend_refresh(
    spark: SparkSession, data_dir: str, work_dir: str = ""
) -> DataFrame:
    """Compare the stored monthly counts per borough before and after merging later deliveries."""
    store = RequestStore(spark, work_dir or new_run_folder(spark, "request_register"))
    initial_load, updates = _read_deliveries(spark, data_dir)
    store.seed(initial_load)
    store.refresh_monthly_counts()
    store.merge(updates)
    updated_counts = store.refresh_monthly_counts()
    return compare_monthly_counts(store.seeded_monthly_counts(), updated_counts)


def _read_deliveries(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_table(spark, data_dir, table)
        for table in (REQUESTS.table, "request_updates")
    ]
