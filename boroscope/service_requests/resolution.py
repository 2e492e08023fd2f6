"""Resolution time statistics. All functions take clean requests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, percentile_approx, rint, when, year

from boroscope.functions.arithmetic import rounded_ratio
from boroscope.functions.utc import SECONDS_PER_HOUR, utc_date
from boroscope.operators.columns import with_non_null_columns
from boroscope.operators.percentiles import nearest_rank_percentiles

# Longer and negative durations mostly come from placeholder dates and would skew the mean.
MAX_PLAUSIBLE_HOURS = 720
# A closing date in this year or later is a placeholder for a request that is still open.
PLACEHOLDER_YEAR = 2099
PERCENTILES = {"p50_hours": 50, "p90_hours": 90, "p99_hours": 99}


def plausible_hours() -> Column:
    """Return ``resolution_hours`` if it is between 0 and 30 days, otherwise null."""
    hours = col("resolution_hours")
    return when(hours.between(0, MAX_PLAUSIBLE_HOURS), hours)


def effective_closed_date() -> Column:
    """Return ``closed_date``, or null if it is a placeholder for an open request."""
    return when(year(utc_date("closed_date")) < PLACEHOLDER_YEAR, col("closed_date"))


def filter_resolved_requests(requests: DataFrame) -> DataFrame:
    """Keep requests with a plausible resolution time, added as the ``hours`` column."""
    closed_requests = with_non_null_columns(requests, hours=col("resolution_hours"))
    return closed_requests.filter(col("hours").between(0, MAX_PLAUSIBLE_HOURS))


def mean_by_agency(requests: DataFrame) -> DataFrame:
    """Compute mean plausible resolution hours per agency and borough, highest case count first."""
    seconds = rint(col("hours") * SECONDS_PER_HOUR).cast("long")
    case_count = count("*")
    return (
        filter_resolved_requests(requests)
        .groupBy("agency", "borough")
        .agg(
            rounded_ratio(F.sum(seconds), case_count * SECONDS_PER_HOUR, 2).alias(
                "avg_hours"
            ),
            case_count.alias("total_cases"),
        )
        .orderBy(desc("total_cases"), "agency", "borough")
    )


def percentiles_by_agency(requests: DataFrame) -> DataFrame:
    """Compute exact p50, p90 and p99 of plausible resolution hours per agency and borough.

    Durations are whole seconds, so there are at most 721 one-hour buckets of 3,600 distinct values.
    """
    percentiles = nearest_rank_percentiles(
        filter_resolved_requests(requests),
        ["agency", "borough"],
        "hours",
        PERCENTILES,
        band_width=1.0,
    )
    return percentiles.withColumnRenamed("count", "total_cases")


def estimated_quantiles_by_type(
    requests: DataFrame, accuracy: int = 2_000
) -> DataFrame:
    """Estimate p50, p90 and p99 per complaint type, with rank error of at most 1/``accuracy``."""
    fractions = [percent / 100 for percent in PERCENTILES.values()]
    return (
        filter_resolved_requests(requests)
        .groupBy("complaint_type")
        .agg(
            count("*").alias("total_cases"),
            percentile_approx("hours", fractions, accuracy).alias("quantiles"),
        )
        .withColumns(
            {name: col("quantiles")[index] for index, name in enumerate(PERCENTILES)}
        )
        .drop("quantiles")
    )
