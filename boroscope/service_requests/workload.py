"""Agency backlog and workload over time. All functions take clean requests."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    isnotnull,
    lit,
    unix_micros,
    when,
)

from boroscope.functions.utc import MICROS_PER_HOUR, utc_date
from boroscope.operators.columns import named_struct
from boroscope.operators.sequences import Sequences
from boroscope.workspace import materialize_with_metrics


def daily_backlog(requests: DataFrame) -> DataFrame:
    """Compute opened, closed and end-of-day backlog counts for each agency and day with activity.

    Requests that closed before they were created are excluded. The running sum is computed over
    daily aggregates rather than individual requests.
    """
    events = array(
        named_struct(day=utc_date("created_date"), opened=1, closed=0),
        named_struct(day=utc_date("closed_date"), opened=0, closed=1),
    )
    has_valid_dates = coalesce("resolution_hours", lit(0)) >= 0
    agency_window = Window.partitionBy("agency").orderBy("day")
    return (
        requests.select("agency", inline(when(has_valid_dates, events)))
        .filter(isnotnull("day"))
        .groupBy("agency", "day")
        .agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
        .withColumn("backlog", F.sum(col("opened") - col("closed")).over(agency_window))
    )


def build_workload_features(
    requests: DataFrame, lookback_hours: int = 168
) -> DataFrame:
    """Build point-in-time backlog and ZIP volume features as of each request's creation.

    ``open_ahead`` counts earlier requests in the same borough and agency that were still open, and
    ``zip_requests_7d`` counts requests in the same ZIP code over the previous ``lookback_hours``.
    To avoid a self-join, each request increments both counters just after its creation, decrements
    them when it closes or leaves the lookback window, and reads their running totals at creation.
    """
    request_times, metrics = materialize_with_metrics(
        requests.select(
            "row_id",
            "borough",
            "agency",
            "zip_code",
            unix_micros("created_date").alias("created"),
            unix_micros("closed_date").alias("closed"),
        ),
        requests=count("*"),
    )
    created = col("created")
    closed = col("closed")
    counters = array(
        named_struct(
            is_queue=True, area=col("borough"), owner=col("agency"), until=closed
        ),
        named_struct(
            is_queue=False,
            area=col("zip_code"),
            owner=None,
            until=created + (lookback_hours * MICROS_PER_HOUR + 1),
        ),
    )
    events = (
        request_times.select("row_id", "created", inline(counters))
        .filter(col("is_queue") | isnotnull("area"))
        .select("row_id", "is_queue", "area", "owner", inline(_counter_events(created)))
        .filter(isnotnull("tick"))
    )
    ordered_events = Sequences.of(
        events,
        ["is_queue", "area", "owner"],
        ["tick", "row_id"],
        6 * metrics["requests"],
    )
    running_total = col("level")
    return (
        ordered_events.with_running_total("level", col("step"))
        .rows.filter(col("step") == 0)
        .groupBy("row_id")
        .agg(
            F.max(when(col("is_queue"), running_total)).alias("open_ahead"),
            F.max(when(~col("is_queue"), running_total)).alias("zip_requests_7d"),
        )
    )


def _counter_events(created: Column) -> Column:
    """Build a request's counter read, increment and decrement events, in half-microsecond ticks.

    Updates use even ticks and reads use odd ticks, so a read sees all updates at its timestamp.
    """
    expires_at = col("until")
    has_active_interval = expires_at.isNull() | (expires_at > created + 1)
    return array(
        named_struct(tick=2 * created + 1, step=0),
        named_struct(tick=when(has_active_interval, 2 * (created + 1)), step=1),
        named_struct(tick=when(has_active_interval, 2 * expires_at), step=-1),
    )
