"""Nowcast recent daily request counts to correct for publication lag."""

from itertools import accumulate
from operator import mul

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_from_unix_date,
    explode,
    get,
    greatest,
    inline,
    lit,
    sequence,
    try_divide,
    when,
)

from boroscope.functions.utc import epoch_day
from boroscope.operators.columns import named_struct
from boroscope.operators.ranking import top_n_per_group
from boroscope.workspace import materialize_with_metrics

# Lookback window for each borough's baseline daily request rate.
_BASELINE_DAYS = 365


def nowcast_daily_requests(versions: DataFrame, days: int = 90) -> DataFrame:
    """Return published and estimated final request counts per borough for each of the last ``days``.

    Requests are published days or months after they are filed, so recent counts show a false drop.
    ``completeness`` is the share of a day's requests expected to be published by now, based on all
    earlier days. The estimate is the published count plus the missing share of the borough's
    baseline daily rate.

    ``versions`` must be valid requests with ``published_at``; only the first published version of
    each is used. The feed's last publication day is incomplete and is excluded. Days before the
    feed started were backfilled, so their delays are not used to estimate completeness.
    """
    first_versions = top_n_per_group(
        versions, ["unique_key"], ["published_at", "row_id"], 1
    )
    counts, metrics = materialize_with_metrics(
        first_versions.groupBy(
            "borough",
            epoch_day("created_date").alias("day"),
            epoch_day("published_at").alias("published_day"),
        ).count(),
        first_day=coalesce(F.min("published_day"), lit(0)),
        today=coalesce(F.max("published_day") - 1, lit(0)),
    )
    age = col("age")
    day = col("day")
    feed_age = metrics["today"] - metrics["first_day"]
    observed = counts.withColumns(
        {
            "age": metrics["today"] - day,
            "delay": greatest(col("published_day") - day, lit(0)),
        }
    ).filter(col("delay") <= age)

    shares = _estimate_completeness_by_age(
        observed.filter(age <= feed_age), max(days, _BASELINE_DAYS)
    )
    baseline_days = min(_BASELINE_DAYS, feed_age + 1)
    baseline_count = F.sum(when(age < baseline_days, col("count")).otherwise(0))
    baseline_rate = try_divide(baseline_count, lit(float(sum(shares[:baseline_days]))))
    date_spine = observed.groupBy("borough").agg(
        baseline_rate.alias("usual_rate"),
        explode(sequence(lit(0), lit(days - 1))).alias("age"),
    )
    published = (
        observed.filter(age < days)
        .groupBy("borough", "age")
        .agg(F.sum("count").alias("out"))
    )
    published_count = coalesce("out", lit(0))
    completeness = get(lit(shares[:days]), age)
    return date_spine.join(published, ["borough", "age"], "left").select(
        "borough",
        date_from_unix_date(metrics["today"] - age).alias("day"),
        published_count.alias("published_requests"),
        completeness.alias("completeness"),
        (published_count + (1 - completeness) * col("usual_rate")).alias(
            "estimated_requests"
        ),
    )


def _estimate_completeness_by_age(observed: DataFrame, num_ages: int) -> list[float]:
    """Estimate chain-ladder completeness for the first ``num_ages`` ages, using all delays.

    The development factor for an age uses only days that have reached that age. More recent days
    are still missing their late requests and would understate the lag. The collected result has at
    most one row per day since the feed started.
    """
    request_count = col("count")
    publish_and_censor_events = array(
        named_struct(reached=col("delay"), gained=request_count, change=request_count),
        named_struct(reached=col("age") + 1, gained=0, change=-request_count),
    )
    events_by_age = observed.select(inline(publish_and_censor_events)).groupBy(
        "reached"
    )
    inverse_factors = [1.0] * (num_ages + 1)
    running_total = 0
    for age, newly_published, delta in sorted(
        events_by_age.sum("gained", "change").collect()
    ):
        running_total += delta
        if newly_published:
            inverse_factors[min(age, num_ages)] *= (
                running_total - newly_published
            ) / running_total
    return list(accumulate(inverse_factors[:0:-1], mul))[::-1]
