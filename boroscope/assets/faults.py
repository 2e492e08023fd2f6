"""Match residents' fault reports to infrastructure assets.

Functions in this module expect cleaned ``requests`` and parsed ``assets``.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    date_from_unix_date,
    datediff,
    explode,
    floor,
    greatest,
    isnotnull,
    isnull,
    lead,
    least,
    lit,
    min_by,
    sequence,
    unix_date,
    when,
    year,
)

from boroscope.assets.register import is_in_service
from boroscope.functions.arithmetic import sum_or_zero
from boroscope.functions.geo import has_valid_coordinates
from boroscope.functions.text import normalize_name
from boroscope.functions.utc import utc_date
from boroscope.operators.columns import with_non_null_columns
from boroscope.operators.places import join_within_distance, filter_valid_coordinates
from boroscope.workspace import materialize_with_metrics

# Maps each normalized complaint type to the asset type it refers to.
ASSET_TYPE_BY_FAULT = {
    "LAMP OUT": "LAMP",
    "SIGNAL FAULT": "SIGNAL",
    "BURST PIPE": "MAIN",
}
# Meter anomaly that indicates a fault: leaking mains read high, failed lamps and signals read zero.
METER_ANOMALY_BY_ASSET_TYPE = {"LAMP": "dead", "SIGNAL": "dead", "MAIN": "high"}
# Distances within this tolerance are treated as ties.
_TIE_TOLERANCE_METRES = 0.001
_DAYS_PER_YEAR = 365.25


def match_reports_to_assets(
    requests: DataFrame, assets: DataFrame, radius_metres: float = 100
) -> DataFrame:
    """Match each fault report to the nearest asset of the relevant type.

    Returns one row per report with ``row_id``, ``day``, ``kind``, ``outcome``, ``asset_id`` and
    ``metres``. The outcome is ``matched``, ``unlocated`` (no valid coordinates) or ``no_asset``.

    Candidates must be within ``radius_metres`` and in service on the report date; ties go to the
    smallest asset ID. Before the spatial join, reports are deduplicated by type, location and day,
    and assets by type, location and service dates.
    """
    complaint_type = normalize_name("complaint_type")
    asset_type = coalesce(
        *(
            when(complaint_type == fault, kind)
            for fault, kind in ASSET_TYPE_BY_FAULT.items()
        )
    )
    join_keys = ["kind", "latitude", "longitude", "day"]
    fault_requests = with_non_null_columns(
        requests, kind=asset_type, day=utc_date("created_date")
    )
    reports, date_bounds = materialize_with_metrics(
        fault_requests.select("row_id", *join_keys), first_day=F.min(unix_date("day"))
    )
    # Dates before the first report cannot affect matching, so clamp them to deduplicate more assets.
    first_day = date_from_unix_date(lit(date_bounds["first_day"]).cast("int"))
    candidate_assets = (
        filter_valid_coordinates(
            assets.filter(col("kind").isin(*ASSET_TYPE_BY_FAULT.values()))
        )
        .withColumn("installed_date", greatest("installed_date", first_day))
        .filter(is_in_service(col("installed_date")))
        .groupBy("kind", "latitude", "longitude", "installed_date", "retired_date")
        .agg(F.min("asset_id").alias("asset_id"))
    )
    distinct_reports = (
        reports.filter(has_valid_coordinates()).select(join_keys).distinct()
    )
    nearest_assets = (
        join_within_distance(
            distinct_reports, candidate_assets, radius_metres, ["kind"]
        )
        .filter(is_in_service(col("day")))
        .withColumn("least", F.min("metres").over(Window.partitionBy(join_keys)))
        .filter(col("metres") <= col("least") + _TIE_TOLERANCE_METRES)
        .groupBy(join_keys)
        .agg(
            F.min("asset_id").alias("asset_id"),
            min_by("metres", "asset_id").alias("metres"),
        )
    )
    outcome = when(~has_valid_coordinates(), "unlocated").when(
        isnull("asset_id"), "no_asset"
    )
    return reports.join(nearest_assets, join_keys, "left").select(
        "row_id",
        "day",
        "kind",
        outcome.otherwise("matched").alias("outcome"),
        "asset_id",
        "metres",
    )


def compute_fault_rates(requests: DataFrame, assets: DataFrame) -> DataFrame:
    """Compute faults per 100 service years by asset type and installation ``decade``.

    The rates show which cohort to replace first. Reports for the same asset and day count as one
    fault. Service time is measured between the first and last report dates. Assets without valid
    coordinates are excluded because no report can be matched to them.
    """
    matches, date_bounds = materialize_with_metrics(
        match_reports_to_assets(requests, assets),
        first=F.min(unix_date("day")),
        end=F.max(unix_date("day")) + 1,
    )
    fault_counts = matches.groupBy("asset_id").agg(
        count_distinct("day").alias("faults")
    )
    start = greatest(unix_date("installed_date"), lit(date_bounds["first"] or 0))
    end = least(unix_date("retired_date"), lit(date_bounds["end"] or 0))
    return (
        filter_valid_coordinates(
            assets.filter(col("kind").isin(*ASSET_TYPE_BY_FAULT.values()))
        )
        .filter(start < end)
        .join(fault_counts, "asset_id", "left")
        .groupBy(
            "kind",
            (floor(year("installed_date") / 10) * 10).cast("int").alias("decade"),
        )
        .agg(
            count("*").alias("assets"),
            (F.sum(end - start) / _DAYS_PER_YEAR).alias("service_years"),
            sum_or_zero("faults").alias("faults"),
        )
        .withColumn("faults_per_100_years", 100 * col("faults") / col("service_years"))
    )


def count_metered_fault_reports(
    anomalies: DataFrame, matches: DataFrame, grace_days: int = 7
) -> DataFrame:
    """Compute ``reports`` and ``days_to_report`` for each fault interval detected by a meter.

    An interval with zero reports is an unreported fault. ``anomalies`` comes from
    ``meters.detect_usage_anomalies`` and ``matches`` from ``match_reports_to_assets``. A report is
    attributed to its asset's most recently started fault interval, unless that ended more than
    ``grace_days`` earlier. Both sides of the join have at most one row per asset and day.
    """
    asset_type = col("kind")
    first_day = col("first_day")
    fault_finding = coalesce(
        *(
            when(asset_type == kind, finding)
            for kind, finding in METER_ANOMALY_BY_ASSET_TYPE.items()
        )
    )
    next_start = lead(first_day).over(Window.partitionBy("asset_id").orderBy(first_day))
    delay_days = when(isnotnull("count"), datediff("day", first_day))
    daily_reports = (
        matches.filter(isnotnull("asset_id")).groupBy("asset_id", "day").count()
    )
    return (
        anomalies.filter(col("finding") == fault_finding)
        .withColumn(
            "watched_until", least(col("last_day") + grace_days, next_start - 1)
        )
        .withColumn("day", explode(sequence(first_day, "watched_until")))
        .join(daily_reports, ["asset_id", "day"], "left")
        .groupBy("asset_id", asset_type, first_day, "last_day")
        .agg(
            sum_or_zero("count").alias("reports"),
            F.min(delay_days).alias("days_to_report"),
        )
    )
