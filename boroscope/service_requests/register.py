"""Persistent table of clean requests, updated incrementally by upserting deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from boroscope.functions.arithmetic import sum_or_zero
from boroscope.operators.columns import union_by_name
from boroscope.service_requests.cleaning import REQUEST_CLEANER
from boroscope.sources import files
from boroscope.sources.feeds import REQUESTS
from boroscope.sources.store import AggregateTable, Table, make_sum_aggregator
from boroscope.sources.versioned import VersionedTable

MONTH_KEYS = ("borough", "year", "month")


class RequestStore:
    """Stores clean requests and their monthly counts per borough under one directory.

    Merges are idempotent, order-independent and safe to retry after an interruption: the result is
    always the same as cleaning all deliveries in a single batch.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.requests = VersionedTable(
            Table(spark, files.join(path, "requests")), REQUESTS.key
        )
        self._monthly = AggregateTable(
            Table(spark, files.join(path, "monthly_counts")),
            make_sum_aggregator(MONTH_KEYS, "requests"),
        )

    def seed(self, raw_requests: DataFrame) -> None:
        """Run the initial load. Does nothing if the table already exists."""
        self.requests.merge(REQUEST_CLEANER.versions(raw_requests), number=0)

    def merge(self, raw_requests: DataFrame) -> None:
        """Clean and upsert a delivery, ignoring invalid and stale rows."""
        self.requests.merge(REQUEST_CLEANER.versions(raw_requests))

    def refresh_monthly_counts(self) -> DataFrame:
        """Apply request changes since the last refresh and return the updated monthly counts."""
        self.requests.propagate(
            self._monthly,
            lambda changes: changes.select(*MONTH_KEYS, col("sign").alias("requests")),
        )
        return self._monthly.read()

    def seeded_monthly_counts(self) -> DataFrame:
        """Return the monthly counts as of the initial load, ignoring later merges."""
        return self._monthly.table.read(self._monthly.table.history()[:1])


def compare_monthly_counts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return two snapshots of the monthly counts side by side, filling missing groups with 0."""
    snapshots = {"count_before": before, "count_after": after}
    return (
        union_by_name(
            counts.withColumnRenamed("requests", name)
            for name, counts in snapshots.items()
        )
        .groupBy(*MONTH_KEYS)
        .agg(*(sum_or_zero(name).alias(name) for name in snapshots))
    )
