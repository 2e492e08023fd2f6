"""Usage metrics and anomaly detection for streets, the only asset type covered by two feeds.

Traffic counters provide usage patterns and reveal faulty readings. Service requests identify each
street's problems and the weeks in which it far exceeded its usual share of the borough's requests.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    isnotnull,
    lit,
    log,
    min_by,
    nullif,
    regexp_replace,
    struct,
    trunc,
    try_divide,
    when,
)

from boroscope.functions.text import canonicalize_borough, normalize_name
from boroscope.functions.utc import utc_date
from boroscope.operators.columns import (
    named_struct,
    union_by_name,
    with_non_null_columns,
)
from boroscope.traffic import counters
from boroscope.traffic.readings import (
    QUARTERS_PER_DAY,
    QUARTERS_PER_HOUR,
    counter_readings,
    quarter_to_hour,
    is_weekend,
)
from boroscope.workspace import run_concurrently, materialize

STREET_KEYS = ["borough", "street"]
# For streets with a constant share of requests, the false positive rate is about 1 week in 30,000.
SURGE_SCORE_THRESHOLD = 4.0
# A counter is unreliable if its ratio of outage slots or outliers to readings exceeds these limits.
MAX_OUTAGE_SHARE, MAX_OUTLIER_SHARE = 0.1, 0.05

_HOUSE_NUMBER_PATTERN = r"^\d+(?:-\d+)?[A-Z]? "


def summarize_street_usage(requests: DataFrame, traffic: DataFrame) -> DataFrame:
    """Return usage metrics, anomalies and ``findings`` for each street with a counter or request.

    Expects cleaned ``requests`` with an ``incident_address`` column and validated ``traffic`` with
    a ``street`` column. ``findings`` lists the issues to review, or is null if there are none.
    Counters that never report both street and borough are grouped into one row where both are null.
    """
    traffic_stats, request_stats = run_concurrently(
        requests.sparkSession,
        lambda task: task(),
        [
            lambda: _aggregate_traffic_by_street(traffic),
            lambda: _aggregate_requests_by_street(requests),
        ],
    )
    reading_count = col("readings")
    findings = concat_ws(
        ", ",
        when(col("surge_weeks") > 0, "request surge"),
        when(col("outage_slots") > MAX_OUTAGE_SHARE * reading_count, "counter outages"),
        when(
            col("outlier_readings") > MAX_OUTLIER_SHARE * reading_count,
            "erratic counts",
        ),
    )
    count_cols = [
        "counters",
        "readings",
        "outlier_readings",
        "outage_slots",
        "requests",
        "surge_weeks",
    ]
    return (
        traffic_stats.join(request_stats, STREET_KEYS, "full")
        .fillna(0, count_cols)
        .select(
            *STREET_KEYS,
            "counters",
            "readings",
            "daily_volume",
            "peak_hour",
            "weekend_ratio",
            "outlier_readings",
            (col("outage_slots") / QUARTERS_PER_HOUR).alias("outage_hours"),
            "requests",
            "top_complaint_type",
            "surge_weeks",
            "worst_week",
            "worst_week_requests",
            "worst_week_expected",
            nullif(findings, lit("")).alias("findings"),
        )
    )


def _argmax(score: Column, value: Column | str) -> Column:
    """Aggregate to the non-null value with the highest score, choosing the smallest on ties."""
    is_candidate = isnotnull(value) & score.isNotNull()
    return min_by(value, when(is_candidate, struct(-score, value)))


def _aggregate_traffic_by_street(traffic: DataFrame) -> DataFrame:
    """Aggregate traffic by street, assigning each counter to its most frequently reported one."""
    borough = canonicalize_borough("borough")
    street = normalize_name("street")
    has_location = borough.isNotNull() & street.isNotNull()
    location = when(has_location, named_struct(borough=borough, street=street))
    readings = materialize(counter_readings(traffic, F.min(location).alias("place")))
    counter_locations = materialize(
        readings.groupBy("id", "place")
        .count()
        .groupBy("id")
        .agg(_argmax(col("count"), "place").alias("place"))
    )

    is_weekend_reading = is_weekend(col("quarter"))
    volume = col("volume")
    counter_stats = union_by_name(
        [
            readings.groupBy("id", quarter_to_hour(col("quarter")).alias("hour")).agg(
                count("*").alias("readings"),
                F.sum(volume).alias("volume"),
                count_if(is_weekend_reading).alias("weekend_readings"),
                F.sum(when(is_weekend_reading, volume).otherwise(0)).alias(
                    "weekend_volume"
                ),
            ),
            counter_locations.select("id", lit(1).alias("counters")),
            counters.detect_outliers(readings)
            .groupBy("id")
            .agg(count("*").alias("outlier_readings")),
            counters.detect_outages(readings)
            .groupBy("id")
            .agg(F.sum("slots").alias("outage_slots")),
        ]
    )
    sum_exprs = {name: F.sum(name) for name in counter_stats.drop("id", "hour").columns}
    daily_volume = try_divide(
        QUARTERS_PER_DAY * sum_exprs["volume"], sum_exprs["readings"]
    )
    weekend_mean = try_divide(
        sum_exprs["weekend_volume"], sum_exprs["weekend_readings"]
    )
    weekday_mean = try_divide(
        sum_exprs["volume"] - sum_exprs["weekend_volume"],
        sum_exprs["readings"] - sum_exprs["weekend_readings"],
    )
    return (
        counter_stats.join(counter_locations.select("id", "place.*"), "id")
        .groupBy(*STREET_KEYS, "hour")
        .agg(*(expr.alias(name) for name, expr in sum_exprs.items()))
        .groupBy(*STREET_KEYS)
        .agg(
            *(expr.alias(name) for name, expr in sum_exprs.items()),
            daily_volume.alias("daily_volume"),
            _argmax(try_divide("volume", "readings"), "hour").alias("peak_hour"),
            try_divide(weekend_mean, weekday_mean).alias("weekend_ratio"),
        )
    )


def _aggregate_requests_by_street(requests: DataFrame) -> DataFrame:
    """Aggregate requests by street and detect weekly surges.

    The baseline assumes each street has a constant share of its borough's weekly requests, which
    controls for borough-wide effects such as seasonality and storms. Each week is scored by its
    Poisson deviance residual, which remains reliable for very small expected counts.
    """
    street = regexp_replace(
        normalize_name("incident_address"), _HOUSE_NUMBER_PATTERN, ""
    )
    request_counts = materialize(
        with_non_null_columns(
            requests, borough=canonicalize_borough("borough"), street=street
        )
        .groupBy(
            *STREET_KEYS,
            trunc(utc_date("created_date"), "week").alias("week"),
            "complaint_type",
        )
        .count()
    )
    street_totals = (
        request_counts.groupBy(*STREET_KEYS, "complaint_type")
        .agg(F.sum("count").alias("count"))
        .groupBy(*STREET_KEYS)
        .agg(
            F.sum("count").alias("requests"),
            _argmax(col("count"), "complaint_type").alias("top_complaint_type"),
        )
    )
    weekly_shares = request_counts.groupBy("borough", "week").agg(
        F.expr("sum(count) / sum(sum(count)) OVER (PARTITION BY borough)").alias(
            "week_share"
        )
    )

    observed = col("seen")
    expected = col("requests") * col("week_share")
    deviance = 2 * (observed * log(observed / expected) - observed + expected)
    surge_deviance = when(
        (observed > expected) & (deviance >= SURGE_SCORE_THRESHOLD**2), deviance
    )
    worst_week = _argmax(
        surge_deviance, struct("week", observed, expected.alias("expected"))
    )
    return (
        request_counts.groupBy(*STREET_KEYS, "week")
        .agg(F.sum("count").alias("seen"))
        .join(weekly_shares, ["borough", "week"])
        .join(street_totals, STREET_KEYS)
        .groupBy(*street_totals.columns)
        .agg(
            count(surge_deviance).alias("surge_weeks"),
            worst_week["week"].alias("worst_week"),
            worst_week["seen"].alias("worst_week_requests"),
            worst_week["expected"].alias("worst_week_expected"),
        )
    )
