"""Compare metrics across the cleaned feeds.

Each feed is first aggregated to a common grain. The results are then unioned and re-aggregated,
which replaces several outer joins with one small shuffle.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, dayofweek, isnotnull, try_divide

from boroscope.functions.arithmetic import correlation, per_100k, sum_or_zero
from boroscope.functions.parsing import parse_minute_of_day
from boroscope.functions.text import canonicalize_borough, normalize_name
from boroscope.operators.columns import union_by_name, with_non_null_columns
from boroscope.traffic.readings import QUARTERS_PER_DAY, quarter_to_date, with_quarter

# A feed's DataFrame and its aggregate expressions, keyed by output column name.
_FeedAggregation = tuple[DataFrame, dict[str, Column]]


def build_monthly_scorecard(
    requests: DataFrame,
    traffic: DataFrame,
    collisions: DataFrame,
    population: DataFrame,
) -> DataFrame:
    """Summarize requests, crashes and mean traffic by month for each borough in ``population``."""
    dated_traffic = with_non_null_columns(traffic, month=col("month")).filter(
        "month BETWEEN 1 AND 12"
    )
    monthly_totals = _aggregate_feeds(
        ["year", "month"],
        (requests, {"complaints": count("*")}),
        (collisions, {"collisions": count("*"), "injured": F.sum("persons_injured")}),
        (dated_traffic, _traffic_aggregates()),
    )
    rates = (
        per_100k(col(name), col("population")).alias(f"{name}_per_100k")
        for name in ("complaints", "collisions")
    )
    return monthly_totals.join(population, "borough").select(
        "borough",
        "year",
        "month",
        "complaints",
        "collisions",
        "injured",
        _mean_volume().alias("avg_volume"),
        *rates,
    )


def aggregate_by_street(collisions: DataFrame, traffic: DataFrame) -> DataFrame:
    """Compute the crash count and daily traffic volume for every street in either feed.

    ``traffic`` must include a ``street`` column.
    """
    street_totals = _aggregate_feeds(
        ["street"],
        (
            with_non_null_columns(collisions, street=normalize_name("on_street_name")),
            {"collisions": count("*")},
        ),
        (
            with_non_null_columns(traffic, street=normalize_name("street")),
            _traffic_aggregates(),
        ),
    )
    daily_volume = QUARTERS_PER_DAY * _mean_volume()
    return street_totals.withColumn("daily_volume", daily_volume).drop("total_volume")


def compute_corridor_rates(street_totals: DataFrame) -> DataFrame:
    """Compute crashes per 1,000 daily vehicles for ``aggregate_by_street`` rows with crashes."""
    rate = try_divide("collisions", "daily_volume") * 1000
    return street_totals.filter(col("collisions") > 0).withColumn(
        "collisions_per_1000_daily", rate
    )


def compute_weekly_correlation(
    requests: DataFrame, traffic: DataFrame, collisions: DataFrame
) -> DataFrame:
    """Correlate each borough's crashes and requests with traffic across the hours of the week."""
    hourly_totals = _aggregate_by_hour_of_week(
        traffic, collisions, (requests, {"complaints": count("*")})
    )
    return hourly_totals.groupBy("borough").agg(
        count("*").cast("int").alias("cells"),
        correlation(_mean_volume(), "collisions", min_rows=3).alias(
            "collision_correlation"
        ),
        correlation(_mean_volume(), "complaints", min_rows=3).alias(
            "complaint_correlation"
        ),
    )


def compute_hourly_risk(traffic: DataFrame, collisions: DataFrame) -> DataFrame:
    """Compute per-vehicle crash risk by borough and hour of day, relative to the borough average.

    Raw crash counts peak with traffic volume. ``relative_risk`` adjusts for exposure by dividing
    the hour's share of crashes by its share of traffic.
    """

    def share_of_borough(col_name: str) -> Column:
        return try_divide(col_name, F.sum(col_name).over(Window.partitionBy("borough")))

    return (
        _aggregate_by_hour_of_week(traffic, collisions)
        .groupBy("borough", "hour")
        .agg(
            F.sum("collisions").alias("collisions"),
            F.sum(_mean_volume()).alias("volume"),
        )
        .withColumns(
            {
                "collision_share": share_of_borough("collisions"),
                "traffic_share": share_of_borough("volume"),
            }
        )
        .withColumn("relative_risk", try_divide("collision_share", "traffic_share"))
        .drop("volume")
    )


def _aggregate_by_hour_of_week(
    traffic: DataFrame, collisions: DataFrame, *extra_feeds: _FeedAggregation
) -> DataFrame:
    """Aggregate feeds by borough, weekday and hour, keeping only groups with traffic readings."""
    timed_traffic = with_quarter(traffic.filter(isnotnull("boro"))).withColumn(
        "day_of_week", dayofweek(quarter_to_date(col("quarter")))
    )
    timed_collisions = with_non_null_columns(
        collisions,
        day_of_week=dayofweek("crash_date"),
        hour=(parse_minute_of_day(col("crash_time")) / 60).cast("int"),
    )
    hourly_totals = _aggregate_feeds(
        ["day_of_week", "hour"],
        (timed_traffic, _traffic_aggregates()),
        (timed_collisions, {"collisions": count("*")}),
        *extra_feeds,
    )
    return hourly_totals.filter(col("traffic_rows") > 0)


def _aggregate_feeds(group_keys: list[str], *feeds: _FeedAggregation) -> DataFrame:
    """Aggregate feeds by canonical borough and ``group_keys``, using 0 where a feed has no rows."""
    partial_totals = union_by_name(
        df.groupBy("borough", *group_keys).agg(
            *(expr.alias(name) for name, expr in agg_exprs.items())
        )
        for df, agg_exprs in feeds
    )
    return partial_totals.groupBy(
        canonicalize_borough("borough").alias("borough"), *group_keys
    ).agg(
        *(sum_or_zero(name).alias(name) for _, agg_exprs in feeds for name in agg_exprs)
    )


def _traffic_aggregates() -> dict[str, Column]:
    return {"traffic_rows": count("*"), "total_volume": F.sum("volume")}


def _mean_volume() -> Column:
    return try_divide("total_volume", "traffic_rows")
