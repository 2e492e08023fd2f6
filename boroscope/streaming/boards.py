"""Live dashboards over mutable records, where updates retract the previous version's values.

Streaming aggregations do not support retractions, so each micro-batch is upserted into a table of
latest versions, and the added and replaced rows are used to adjust the dashboard aggregates.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit

from boroscope.collisions.cleaning import COLLISION_CLEANER
from boroscope.functions.arithmetic import rounded_per_100k
from boroscope.service_requests.cleaning import REQUEST_CLEANER
from boroscope.sources.feeds import COLLISIONS, REQUESTS
from boroscope.sources.store import FULL, AggregateTable, make_sum_aggregator
from boroscope.sources.versioned import VersionedTable
from boroscope.streaming.job import StreamJob


class OpenRequestDashboard(StreamJob):
    """Tracks the open request count and oldest open request per agency and borough.

    An intermediate table counts open requests by creation time, so the next oldest can be found
    when the oldest closes. Its size scales with the open backlog rather than the full history.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._current = VersionedTable(self.table("requests"), REQUESTS.key)
        self._ledger = AggregateTable(
            self.table("ledger"),
            make_sum_aggregator(["agency", "borough", "created_date"], "open_requests"),
            max_deltas=50,
        )
        self._board = self.table("board")

    def seed(self, raw_df: DataFrame) -> None:
        """Bootstrap the job from existing requests. No-op if it is already initialised."""
        self.absorb(self.prepare(raw_df), batch_id=-1)

    def prepare(self, raw_df: DataFrame) -> DataFrame:
        return REQUEST_CLEANER.versions(raw_df).select(
            "unique_key",
            "row_id",
            "agency",
            "borough",
            "created_date",
            isnull("closed_date").alias("is_open"),
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        commit_number = self._current.merge(batch_df, batch_id + 1)
        self._current.propagate(
            self._ledger,
            lambda changes_df: changes_df.filter("is_open").select(
                "agency", "borough", "created_date", col("sign").alias("open_requests")
            ),
        )
        dashboard_df = (
            self._ledger.read()
            .groupBy("agency", "borough")
            .agg(
                F.sum("open_requests").alias("open_requests"),
                F.min("created_date").alias("oldest_created"),
            )
        )
        self._board.commit(dashboard_df, FULL, commit_number)

    def result(self) -> DataFrame:
        return self._board.read()


class SafetyIndexDashboard(StreamJob):
    """Tracks yearly collisions, injuries and collision rate for each borough in ``population``."""

    def __init__(self, spark: SparkSession, folder: str, population: DataFrame):
        super().__init__(spark, folder)
        self._population = population
        self._current = VersionedTable(self.table("collisions"), COLLISIONS.key)
        self._totals = AggregateTable(
            self.table("totals"),
            make_sum_aggregator(["borough", "year"], "collisions", "injured"),
        )
        self._board = self.table("board")

    def prepare(self, raw_df: DataFrame) -> DataFrame:
        return COLLISION_CLEANER.versions(raw_df).select(
            "collision_id", "row_id", "borough", "year", "persons_injured"
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        self._current.merge(batch_df, batch_id)
        sign = col("sign").cast("long")
        self._current.propagate(
            self._totals,
            lambda changes_df: changes_df.select(
                "borough",
                "year",
                sign.alias("collisions"),
                (sign * coalesce("persons_injured", lit(0))).alias("injured"),
            ),
        )
        totals_df = self._totals.read()
        rate = rounded_per_100k(col("collisions"), col("population"))
        dashboard_df = totals_df.join(self._population, "borough").select(
            *totals_df.columns, rate.alias("collisions_per_100k")
        )
        self._board.commit(dashboard_df, FULL, batch_id)

    def result(self) -> DataFrame:
        return self._board.read()
