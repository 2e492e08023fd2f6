"""Streaming aggregations that deduplicate records and include late-arriving data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lit, unix_micros, when

from boroscope.functions.text import normalize_name
from boroscope.functions.utc import MICROS_PER_HOUR, floor_div, hour_start
from boroscope.operators.columns import with_non_null_columns
from boroscope.service_requests.cleaning import REQUEST_CLEANER
from boroscope.streaming.job import DistinctSummaryJob
from boroscope.traffic.cleaning import TRAFFIC_CLEANER
from boroscope.traffic.readings import quarter_to_timestamp, with_quarter


class HourlyComplaints(DistinctSummaryJob):
    """Counts distinct requests and late-published requests per borough and creation hour.

    A request is late unless one of its records was published on time, and that record may arrive
    last. "Exists" and "on time" are therefore separate facts; the late count is their difference.
    """

    late_after_hours = 168

    def facts(self, raw_df: DataFrame) -> DataFrame:
        start = hour_start("created_date")
        delay_micros = unix_micros("published_at") - unix_micros(start)
        is_on_time = delay_micros <= self.late_after_hours * MICROS_PER_HOUR
        flags = when(is_on_time, lit([False, True])).otherwise(lit([False]))
        return REQUEST_CLEANER.versions(raw_df, ["published_at"]).select(
            "borough",
            start.alias("hour_start"),
            "unique_key",
            explode(flags).alias("in_time"),
        )

    def summarise(self, new_facts_df: DataFrame) -> DataFrame:
        is_on_time = col("in_time")
        return new_facts_df.select(
            "borough",
            "hour_start",
            when(is_on_time, 0).otherwise(1).alias("complaints"),
            when(is_on_time, -1).otherwise(1).alias("late_complaints"),
        )

    def fold(self, partial_aggs_df: DataFrame) -> DataFrame:
        return partial_aggs_df.groupBy("borough", "hour_start").agg(
            *(F.sum(name).alias(name) for name in ("complaints", "late_complaints"))
        )


class RollingTraffic(DistinctSummaryJob):
    """Aggregates traffic per borough over one-hour windows that slide every 15 minutes."""

    def facts(self, raw_df: DataFrame) -> DataFrame:
        return TRAFFIC_CLEANER.validate(raw_df)

    def summarise(self, new_facts_df: DataFrame) -> DataFrame:
        slot_aggs_df = (
            with_quarter(TRAFFIC_CLEANER.derive(new_facts_df))
            .groupBy("borough", quarter_to_timestamp(col("quarter")).alias("slot"))
            .agg(
                count("*").alias("readings"),
                F.sum("volume").alias("total_volume"),
                F.max("volume").alias("max_volume"),
            )
        )
        window = F.window("slot", "60 minutes", "15 minutes")
        return slot_aggs_df.withColumn("window_start", window["start"]).drop("slot")

    def fold(self, partial_aggs_df: DataFrame) -> DataFrame:
        return partial_aggs_df.groupBy("borough", "window_start").agg(
            F.sum("readings").alias("readings"),
            F.sum("total_volume").alias("total_volume"),
            F.max("max_volume").alias("max_volume"),
        )


class ComplaintBursts(DistinctSummaryJob):
    """Sessionizes complaints by address and type, with a maximum gap of two hours.

    The summary retains all sessions, including single-report ones, because a late report can
    extend a session or merge two.
    """

    max_gap_hours = 2

    def facts(self, raw_df: DataFrame) -> DataFrame:
        reports_df = with_non_null_columns(
            REQUEST_CLEANER.conform(raw_df).dropna(
                subset=["unique_key", "complaint_type"]
            ),
            address=normalize_name("incident_address"),
            **REQUEST_CLEANER.read("created_date"),
        )
        return reports_df.select(
            "unique_key", "address", "complaint_type", "created_date"
        )

    def summarise(self, new_facts_df: DataFrame) -> DataFrame:
        return new_facts_df.select(
            "address",
            "complaint_type",
            col("created_date").alias("first_created"),
            col("created_date").alias("last_created"),
            lit(1).alias("reports"),
        )

    def fold(self, partial_aggs_df: DataFrame) -> DataFrame:
        """Merge sessions that overlap or are within the maximum gap of each other.

        Sessions starting in the same two-hour bucket always merge, so they are combined before the
        shuffle. The window then sees at most twelve rows per key per day, even for hot keys.
        """
        keys = ["address", "complaint_type"]
        max_gap_micros = self.max_gap_hours * MICROS_PER_HOUR
        start_micros = unix_micros("first_created")
        session_aggs = [
            F.min("first_created").alias("first_created"),
            F.max("last_created").alias("last_created"),
            F.sum("reports").alias("reports"),
        ]
        ordered_window = Window.partitionBy(*keys).orderBy("first_created")
        preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
        gap_micros = start_micros - unix_micros(
            F.max("last_created").over(preceding_window)
        )
        return (
            partial_aggs_df.groupBy(
                *keys, floor_div(start_micros, max_gap_micros).alias("period")
            )
            .agg(*session_aggs)
            .withColumn("starts_burst", gap_micros > max_gap_micros)
            .withColumn("burst", count_if("starts_burst").over(ordered_window))
            .groupBy(*keys, "burst")
            .agg(*session_aggs)
            .drop("burst")
        )

    def result(self) -> DataFrame:
        return super().result().filter(col("reports") >= 2)
