"""Geographic analysis of service requests. All functions take clean requests."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    expm1,
    greatest,
    isnotnull,
    lit,
    log1p,
    sqrt,
    struct,
    try_divide,
    unix_seconds,
    var_pop,
    when,
)

from boroscope.functions.arithmetic import per_100k, sum_or_zero
from boroscope.functions.geo import map_cell
from boroscope.functions.text import normalize_zip_code, normalize_name
from boroscope.functions.utc import SECONDS_PER_HOUR
from boroscope.operators.places import filter_valid_coordinates
from boroscope.operators.ranking import top_n_per_group
from boroscope.service_requests.resolution import effective_closed_date
from boroscope.workspace import materialize_with_metrics

# Variances below this threshold are floating-point error from the mean and are treated as zero.
_VARIANCE_EPSILON = 1e-9


def find_hotspot_cells(requests: DataFrame, n: int = 20) -> DataFrame:
    """Return each borough's ``n`` busiest grid cells, with their share and top complaint type."""
    type_sort_key = when(
        isnotnull("complaint_type"), struct(-col("count"), "complaint_type")
    )
    cells = (
        filter_valid_coordinates(requests)
        .groupBy("borough", *map_cell(), "complaint_type")
        .count()
        .groupBy("borough", "cell_y", "cell_x")
        .agg(
            F.sum("count").alias("requests"),
            F.min(type_sort_key)["complaint_type"].alias("top_complaint_type"),
        )
    )
    borough_totals = cells.groupBy("borough").agg(
        F.sum("requests").alias("borough_requests")
    )
    return (
        top_n_per_group(cells, ["borough"], [desc("requests"), "cell_y", "cell_x"], n)
        .join(borough_totals, "borough")
        .select(
            "borough",
            "position",
            "cell_y",
            "cell_x",
            "requests",
            (col("requests") / col("borough_requests")).alias("borough_share"),
            "top_complaint_type",
        )
    )


def request_rates_by_zip(requests: DataFrame, zip_areas: DataFrame) -> DataFrame:
    """Compute requests per 100,000 residents for every ZIP area.

    Requests with an unmatched ZIP code are aggregated into one row with a null ``zip_code``.
    """
    zip_counts = requests.groupBy(normalize_zip_code("zip_code").alias("code")).count()
    return (
        zip_counts.join(zip_areas, col("code") == col("zip_code"), "full")
        .groupBy("zip_code", "borough", "population")
        .agg(sum_or_zero("count").alias("complaints"))
        .withColumn(
            "complaints_per_100k", per_100k(col("complaints"), col("population"))
        )
    )


def compare_resolution_times_by_zip(
    requests: DataFrame, zip_areas: DataFrame, min_score: float = 3
) -> DataFrame:
    """Flag ZIP areas where resolution is ``slower`` or ``faster`` than in the rest of the city.

    An unadjusted mean mostly reflects an area's complaint mix, since potholes take longer than
    noise complaints. ``expected_hours`` adjusts for this using all other requests of the same type
    and year, including those with no matching area. ``score`` is how far ``typical_hours`` exceeds
    it, in standard errors. A type that occurs nowhere else does not contribute to the score.

    Durations are uncapped and transformed to ln(1 + hours). Open requests are measured up to the
    last event in the feed. Only requests that closed before they were created are excluded. Each
    window partition holds one row per area.
    """
    start, end = col("start"), col("end")
    intervals, metrics = materialize_with_metrics(
        requests.select(
            normalize_zip_code("zip_code").alias("code"),
            normalize_name("complaint_type").alias("kind"),
            "year",
            unix_seconds("created_date").alias("start"),
            unix_seconds(effective_closed_date()).alias("end"),
        ),
        last_event=F.max(greatest(start, end)),
    )
    wait_seconds = coalesce(end, lit(metrics["last_event"])) - start
    group_stats = (
        intervals.filter(wait_seconds >= 0)
        .withColumn("wait", log1p(wait_seconds / SECONDS_PER_HOUR))
        .join(zip_areas, col("code") == col("zip_code"), "left")
        .groupBy("zip_code", "borough", "kind", "year")
        .agg(
            count("*").alias("cases"),
            avg("wait").alias("wait"),
            var_pop("wait").alias("variance"),
        )
    )
    cases, log_wait = col("cases"), col("wait")

    def sum_citywide(value: Column | int) -> Column:
        return F.sum(cases * value).over(Window.partitionBy("kind", "year"))

    def geometric_mean_hours(column: str) -> Column:
        return expm1(F.sum(cases * col(column)) / F.sum(cases))

    other_cases = sum_citywide(1) - cases
    expected_log_wait = coalesce(
        try_divide(sum_citywide(log_wait) - cases * log_wait, other_cases), log_wait
    )
    # Variance of a group's residual times its case count, under the null hypothesis of no area effect.
    scaled_variance = try_divide(
        sum_citywide(col("variance") + (log_wait - col("city_wait")) ** 2), other_cases
    )
    variance = F.sum(cases * col("spread"))
    score = col("score")
    total_residual = F.sum(cases * (log_wait - col("others_wait")))
    finding = when(score >= min_score, "slower").when(score <= -min_score, "faster")
    return (
        group_stats.withColumn("city_wait", sum_citywide(log_wait) / sum_citywide(1))
        .withColumns({"others_wait": expected_log_wait, "spread": scaled_variance})
        .filter(isnotnull("zip_code"))
        .groupBy("zip_code", "borough")
        .agg(
            F.sum(cases).alias("total_cases"),
            geometric_mean_hours("wait").alias("typical_hours"),
            geometric_mean_hours("others_wait").alias("expected_hours"),
            when(variance > _VARIANCE_EPSILON, total_residual / sqrt(variance)).alias(
                "score"
            ),
        )
        .withColumn("finding", finding)
    )
