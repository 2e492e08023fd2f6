"""Consistency checks for rows that pass cleaning but contradict themselves or each other."""

import operator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    try_divide,
    when,
)

from boroscope.functions.arithmetic import sum_or_zero
from boroscope.functions.parsing import parse_integer
from boroscope.functions.text import canonicalize_borough, normalize_name
from boroscope.traffic.readings import quarter_at


def count_inconsistent_requests(requests_df: DataFrame) -> DataFrame:
    """Count the requests with inconsistent status and dates per agency.

    Backlogs and waiting times depend only on ``closed_date``. A closed request without one stays in
    the backlog indefinitely, and a placeholder date removes it too early or too late.
    ``requests_df`` must be clean and include ``published_at``. A request that fails several checks
    counts only once towards ``doubtful``.
    """
    has_closed_status = normalize_name("status") == "CLOSED"
    closed_date = col("closed_date")
    violations = {
        "closed_without_date": has_closed_status & closed_date.isNull(),
        "open_with_date": ~has_closed_status & closed_date.isNotNull(),
        "closed_before_created": closed_date < col("created_date"),
        "dated_after_published": greatest("created_date", closed_date)
        > col("published_at"),
    }
    has_violation = reduce(operator.or_, map(col, violations))
    return (
        requests_df.withColumns(violations)
        .groupBy(normalize_name("agency").alias("agency"))
        .agg(
            count("*").alias("requests"),
            *(count_if(name).alias(name) for name in violations),
            count_if(has_violation).alias("doubtful"),
        )
        .withColumn("doubtful_share", col("doubtful") / col("requests"))
    )


def audit_duplicate_traffic(traffic_df: DataFrame) -> DataFrame:
    """Measure double-counted traffic volume per borough and year.

    Cleaning removes only exact duplicates, so a reading resent with a correction or a different
    spelling inflates the totals. ``surplus_volume`` sums all but the highest volume in each slot
    (counter and 15-minute interval). ``traffic_df`` must be clean. Readings without a counter or
    time count towards ``total_volume``, as in every traffic total, but have no slot and cannot be
    identified as duplicates.
    """
    has_slot_key = isnotnull("id") & isnotnull("quarter")
    slots_df = (
        traffic_df.withColumn("minute", parse_integer(col("mm")))
        .withColumn("quarter", quarter_at(col("minute")))
        .groupBy(
            canonicalize_borough("borough").alias("borough"), "year", "id", "quarter"
        )
        .agg(
            (count("*") > 1).alias("is_repeated"),
            (F.min("volume") < F.max("volume")).alias("is_corrected"),
            F.sum("volume").alias("total"),
            F.max("volume").alias("highest"),
        )
    )
    return (
        slots_df.groupBy("borough", "year")
        .agg(
            count_if(has_slot_key).alias("slots"),
            count_if(has_slot_key & col("is_repeated")).alias("repeated_slots"),
            count_if(has_slot_key & col("is_corrected")).alias("corrected_slots"),
            F.sum("total").alias("total_volume"),
            sum_or_zero(when(has_slot_key, col("total") - col("highest"))).alias(
                "surplus_volume"
            ),
        )
        .withColumn("surplus_share", try_divide("surplus_volume", "total_volume"))
    )
