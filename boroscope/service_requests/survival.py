"""Survival analysis of resolution times, including requests that are still open."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    least,
    lit,
    product,
    sqrt,
    try_divide,
    when,
)

from boroscope.functions.arithmetic import sum_or_zero
from boroscope.functions.utc import epoch_day
from boroscope.workspace import materialize_with_metrics


def open_share_by_age(requests: DataFrame) -> DataFrame:
    """Estimate the share of each agency's requests still open ``age_days`` after creation.

    A mean over closed requests is biased in favour of agencies that leave hard cases open. This
    Kaplan-Meier estimate includes open requests, right-censored at the feed's last publication day.
    A later closing date is a placeholder, so the request is treated as open.

    ``requests`` must be clean and include ``published_at``. There is one row per age at which a
    request closed or was censored, so the windows run over days rather than individual requests.
    """
    cohorts, metrics = materialize_with_metrics(
        requests.groupBy(
            "agency",
            epoch_day("created_date").alias("created_day"),
            epoch_day("closed_date").alias("closed_day"),
        ).agg(
            count("*").alias("requests"), F.max("published_at").alias("published_at")
        ),
        last_day=F.max(epoch_day("published_at")),
    )
    last_day = lit(metrics["last_day"])
    counts_by_age = (
        cohorts.withColumn(
            "age_days", least("closed_day", last_day) - col("created_day")
        )
        .filter(col("age_days") >= 0)
        .groupBy("agency", "age_days")
        .agg(
            F.sum("requests").alias("leaving"),
            sum_or_zero(when(col("closed_day") <= last_day, col("requests"))).alias(
                "closed"
            ),
        )
    )

    agency_window = Window.partitionBy("agency")
    age_desc_window = agency_window.orderBy(desc("age_days"))
    age_asc_window = agency_window.orderBy("age_days")
    at_risk = col("at_risk")
    closed = col("closed")
    open_share = product(1 - closed / at_risk).over(age_asc_window)
    greenwood_sum = F.sum(try_divide(closed / at_risk, at_risk - closed)).over(
        age_asc_window
    )
    return counts_by_age.withColumn(
        "at_risk", F.sum("leaving").over(age_desc_window)
    ).select(
        "agency",
        "age_days",
        "at_risk",
        "closed",
        open_share.alias("open_share"),
        (open_share * sqrt(coalesce(greenwood_sum, lit(0.0)))).alias("standard_error"),
    )
