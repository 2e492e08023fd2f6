"""Per-counter time series analysis. All functions take the output of ``counter_readings``."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    isnotnull,
    lag,
    lead,
    lit,
    median,
    sequence,
    struct,
    when,
)

from boroscope.operators.columns import named_struct
from boroscope.operators.sequences import Sequences, with_lookback_columns
from boroscope.traffic.readings import (
    QUARTERS_PER_HOUR,
    quarter_to_date,
    quarter_to_hour,
    quarter_to_timestamp,
)
from boroscope.workspace import materialize_with_metrics


def daily_traffic(readings_df: DataFrame) -> DataFrame:
    """Compute each counter's daily volume and peak hour (four consecutive 15-minute slots)."""
    quarter = col("quarter")
    offset = QUARTERS_PER_HOUR - 1
    day_window = Window.partitionBy("id", "day").orderBy("quarter")
    is_full_hour = lead("quarter", offset).over(day_window) == quarter + offset
    hour_stats = named_struct(
        volume=F.sum("volume").over(day_window.rowsBetween(0, offset)),
        earliness=-quarter,
    )
    peak_hour = F.max("full_hour")
    return (
        readings_df.withColumn("day", quarter_to_date(quarter))
        .withColumn("full_hour", when(is_full_hour, hour_stats))
        .groupBy("id", "day")
        .agg(
            count("*").cast("int").alias("readings"),
            F.sum("volume").alias("total_volume"),
            quarter_to_timestamp(-peak_hour["earliness"]).alias("peak_hour_start"),
            peak_hour["volume"].alias("peak_hour_volume"),
        )
    )


def interpolate_short_gaps(readings_df: DataFrame, max_missing: int = 8) -> DataFrame:
    """Return the readings with gaps of up to ``max_missing`` slots linearly interpolated."""
    lookback = max_missing + 1
    lagged_df = with_lookback_columns(
        readings_df,
        ["id"],
        "quarter",
        lookback,
        lambda window: {"previous": lag(struct("quarter", "volume")).over(window)},
    )
    slot_diff = col("quarter") - col("previous.quarter")
    slots_back = col("back")
    volume_diff = (col("volume") - col("previous.volume")).cast("double")
    interpolated = (
        col("previous.volume") + volume_diff * (slot_diff - slots_back) / slot_diff
    )
    num_missing = when(slot_diff <= lookback, slot_diff - 1).otherwise(0)
    return lagged_df.withColumn("back", explode(sequence(lit(0), num_missing))).select(
        "id",
        quarter_to_timestamp(col("quarter") - slots_back).alias("slot"),
        when(slots_back > 0, interpolated).otherwise(col("volume")).alias("volume"),
        (slots_back > 0).alias("filled"),
    )


def detect_outliers(
    readings_df: DataFrame, min_readings: int = 8, mad_threshold: float = 6
) -> DataFrame:
    """Return outlier readings relative to their counter's median for that hour of day.

    An outlier deviates by more than ``mad_threshold`` times the median absolute deviation (MAD),
    with the MAD floored at 1. Each window partition grows by at most four readings per day,
    regardless of duplicates in the source.
    """
    window = Window.partitionBy("id", "hour")
    abs_deviation = F.abs(col("volume") - col("median_volume"))
    return (
        readings_df.withColumn("hour", quarter_to_hour(col("quarter")))
        .withColumns(
            {
                "peers": count("*").over(window),
                "median_volume": median("volume").over(window),
            }
        )
        .filter(col("peers") >= min_readings)
        .withColumn("median_deviation", median(abs_deviation).over(window))
        .filter(abs_deviation > mad_threshold * greatest("median_deviation", lit(1.0)))
        .select(
            "id",
            quarter_to_timestamp(col("quarter")).alias("slot"),
            "volume",
            "median_volume",
            "median_deviation",
        )
    )


def detect_outages(
    readings_df: DataFrame, min_missing: int = 4, min_zeros: int = 8
) -> DataFrame:
    """Return intervals in which a counter reported no data (``gap``) or only zeros (``stuck``)."""
    materialized_df, metrics = materialize_with_metrics(
        readings_df, readings=count("*")
    )
    quarter = col("quarter")
    is_zero = col("volume") == 0
    num_missing = quarter - col("previous.quarter") - 1
    continues_run = (num_missing == 0) & (is_zero == (col("previous.volume") == 0))
    runs_df = (
        Sequences.of(materialized_df, ["id"], ["quarter"], metrics["readings"])
        .with_previous("previous", "quarter", "volume")
        .with_running_total("run", when(continues_run, 0).otherwise(1))
        .rows.groupBy("id", "run")
        .agg(
            F.min(quarter).alias("start"),
            F.max(num_missing).alias("missing_before"),
            count_if(is_zero).alias("zeros"),
        )
    )
    start = col("start")
    gap = col("missing_before")
    num_zeros = col("zeros")
    outages = array(
        when(
            gap >= min_missing, named_struct(first=start - gap, kind="gap", slots=gap)
        ),
        when(
            num_zeros >= min_zeros,
            named_struct(first=start, kind="stuck", slots=num_zeros),
        ),
    )
    return (
        runs_df.select("id", inline(outages))
        .filter(isnotnull("kind"))
        .select(
            "id",
            quarter_to_timestamp(col("first")).alias("first_slot"),
            quarter_to_timestamp(col("first") + col("slots") - 1).alias("last_slot"),
            "kind",
            "slots",
        )
    )
