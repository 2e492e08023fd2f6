"""Base classes for streaming jobs: checkpointing, exactly-once writes and deduplication."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, struct
from pyspark.sql.streaming import StreamingQuery

from boroscope.session import use_default_settings
from boroscope.sources import files
from boroscope.sources.store import AggregateTable, Table

# State is unbounded, and the default state store would keep all of it on the executor heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """Base class for streaming jobs that maintain tables and a checkpoint under ``folder``.

    Writes are numbered by micro-batch, and each table commits a given number only once. A job
    restarted on the same directory never loses or duplicates rows, regardless of where it stopped.
    """

    # Number of batches to retain superseded commits for in-flight readers.
    grace_batches = 30

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def table(self, *path_parts: str) -> Table:
        """Return a job table that deletes its own superseded commits after the grace period."""
        return Table(
            self.spark, files.join(self.folder, *path_parts), self.grace_batches
        )

    @abstractmethod
    def prepare(self, raw_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""

    @abstractmethod
    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the job's tables with one micro-batch of ``prepare`` output."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the current result from the job's tables."""

    def start(self, raw_df: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger ``interval`` (e.g. ``1 minute``), or ``availableNow``."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.prepare(raw_df)
            .writeStream.outputMode("update")
            .foreachBatch(self.absorb)
            .option("checkpointLocation", files.join(self.folder, "checkpoint"))
            .trigger(**trigger)
        )
        with use_default_settings(self.spark, ROCKSDB_STATE_SETTINGS):
            return writer.start()

    def catch_up(self, raw_df: DataFrame) -> DataFrame:
        """Process all input available since the last checkpoint and return the result."""
        self.start(raw_df).awaitTermination()
        return self.result()


class DistinctSummaryJob(StreamJob):
    """Aggregates the distinct facts in a stream, handling duplicates and late-arriving data.

    No watermark is set because it would drop late rows. The state store retains every fact and
    emits only new ones. Each batch appends its partial aggregates to the summary table as a delta.
    """

    max_deltas = 50

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.summary = AggregateTable(self.table("summary"), self.fold, self.max_deltas)

    @abstractmethod
    def facts(self, raw_df: DataFrame) -> DataFrame:
        """Extract fact rows using stateless transformations. Exact duplicates count once."""

    @abstractmethod
    def summarise(self, new_facts_df: DataFrame) -> DataFrame:
        """Convert new facts to partial aggregates in the summary schema."""

    @abstractmethod
    def fold(self, partial_aggs_df: DataFrame) -> DataFrame:
        """Merge partial aggregates that belong to the same group."""

    def prepare(self, raw_df: DataFrame) -> DataFrame:
        return deduplicate_stream(self.facts(raw_df))

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.summary.add(self.summarise(batch_df), batch_id):
            # The state store only advances if the batch is evaluated, even on a replay.
            batch_df.write.format("noop").mode("append").save()

    def result(self) -> DataFrame:
        return self.summary.read()


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first micro-batch that contains it (update mode).

    ``dropDuplicates`` would send all duplicates of a row to one task, whereas an aggregation
    combines them before the shuffle. A row is new if all its occurrences share one batch
    timestamp, which Spark records in the offset log and reuses on replay.
    """
    return (
        stream_df.select(
            struct("*").alias("row"), current_timestamp().alias("batch_time")
        )
        .groupBy("row")
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
        .select("row.*")
    )
