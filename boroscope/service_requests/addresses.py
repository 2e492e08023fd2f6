"""Address-level request analytics. Input requests must be clean and have ``incident_address``."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    isnull,
    min_by,
    struct,
    unix_micros,
    when,
)

from boroscope.functions.geo import has_valid_coordinates
from boroscope.functions.text import canonicalize_borough, normalize_name
from boroscope.functions.utc import MICROS_PER_HOUR
from boroscope.operators.columns import with_non_null_columns
from boroscope.operators.sequences import Sequences
from boroscope.workspace import materialize, materialize_with_metrics

# 2**14 registers: at most 16 kB per sketch, and a standard error of 0.8%.
SKETCH_PRECISION = 14


def _with_normalised_address(requests_df: DataFrame) -> DataFrame:
    return with_non_null_columns(
        requests_df, address=normalize_name("incident_address")
    )


def link_repeat_requests(
    requests_df: DataFrame, recurrence_hours: int = 720
) -> DataFrame:
    """Link each request to the previous one with the same address and complaint type.

    ``kind`` is ``first`` if there is no previous request, ``duplicate`` if it was still open,
    ``recurrence`` if it closed at most ``recurrence_hours`` earlier, and ``new`` otherwise.
    """
    events_df, metrics = materialize_with_metrics(
        _with_normalised_address(requests_df)
        .filter(isnotnull("complaint_type"))
        .select(
            "row_id",
            "address",
            "complaint_type",
            unix_micros("created_date").alias("created"),
            unix_micros("closed_date").alias("closed"),
        ),
        reports=F.count("*"),
    )
    sequences = Sequences.of(
        events_df,
        ["address", "complaint_type"],
        ["created", "row_id"],
        metrics["reports"],
    )
    micros_since_closed = col("created") - col("previous.closed")
    kind = (
        when(isnull("previous"), "first")
        .when(micros_since_closed.isNull() | (micros_since_closed < 0), "duplicate")
        .when(micros_since_closed <= recurrence_hours * MICROS_PER_HOUR, "recurrence")
        .otherwise("new")
    )
    return sequences.with_previous("previous", "row_id", "closed").rows.select(
        "row_id",
        "address",
        "complaint_type",
        col("previous.row_id").alias("previous_row_id"),
        kind.alias("kind"),
    )


def impute_coordinates(requests_df: DataFrame) -> DataFrame:
    """Impute missing or invalid coordinates with the most frequent point at the request's address.

    ``support`` counts the requests with the same borough and address that report this point, and
    ``agreement`` is their share of those with valid coordinates. The coordinates and both metrics
    are null if no request at the address has valid coordinates.
    """
    address_keys = ["borough", "address"]
    point = col("point")
    count = col("count")
    # Aggregate geolocated requests into a count per point; keep one row for each other request.
    point_counts_df = materialize(
        _with_normalised_address(requests_df)
        .withColumn(
            "point", when(has_valid_coordinates(), struct("latitude", "longitude"))
        )
        .groupBy(
            canonicalize_borough("borough").alias("borough"),
            "address",
            "point",
            when(point.isNull(), col("row_id")).alias("row_id"),
        )
        .count()
    )
    frequency = when(point.isNotNull(), count)
    # Materialise so that adaptive query execution can split the join for skewed addresses.
    lookup_df = materialize(
        point_counts_df.groupBy(*address_keys)
        .agg(
            min_by(point, when(point.isNotNull(), struct(-count, point))).alias("best"),
            F.max(frequency).alias("support"),
            (F.max(frequency) / F.sum(frequency)).alias("agreement"),
            bool_or(point.isNull()).alias("is_wanted"),
        )
        .filter("is_wanted")
    )
    missing_df = point_counts_df.filter(point.isNull())
    return missing_df.join(lookup_df, address_keys).select(
        "row_id", *address_keys, "best.*", "support", "agreement"
    )


def find_frequent_addresses(
    requests_df: DataFrame, min_share: float = 0.001
) -> DataFrame:
    """Return the addresses that account for more than ``min_share`` of requests with an address.

    A fixed-size frequent-items sketch selects the candidates, and only those are counted, so no
    task holds or shuffles a count for every address. The returned counts are exact.
    """
    addresses_df = _with_normalised_address(requests_df).select("address")
    # The sketch holds at most 2 / min_share addresses, which bounds the broadcast and the window.
    candidates_df = addresses_df.freqItems(["address"], min_share / 2).select(
        explode("address_freqItems").alias("candidate")
    )
    return (
        addresses_df.join(
            broadcast(candidates_df), col("address") == col("candidate"), "left"
        )
        .groupBy(col("candidate").alias("address"))
        .agg(F.count("*").alias("estimated_requests"))
        .withColumn(
            "total_requests", F.sum("estimated_requests").over(Window.partitionBy())
        )
        .filter(col("estimated_requests") > min_share * col("total_requests"))
        .dropna(subset="address")
    )


def build_monthly_address_sketches(requests_df: DataFrame) -> DataFrame:
    """Return the request count and a HyperLogLog sketch of addresses per borough and month."""
    return (
        _with_normalised_address(requests_df)
        .groupBy("borough", "year", "month")
        .agg(
            F.count("*").alias("requests"),
            hll_sketch_agg("address", SKETCH_PRECISION).alias("sketch"),
        )
    )


def estimate_distinct_addresses(sketches_df: DataFrame) -> DataFrame:
    """Estimate each borough's distinct address count per month, per year and overall.

    Requires only the output of ``build_monthly_address_sketches``, which may span several runs.
    """
    grouping_sets = [("borough", "year", "month"), ("borough", "year"), ("borough",)]
    return sketches_df.groupingSets(grouping_sets, "borough", "year", "month").agg(
        F.sum("requests").alias("requests"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("addresses"),
    )
