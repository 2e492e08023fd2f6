"""Streaming ingestion of raw lines from the landing zone."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit, when

from boroscope.functions.arithmetic import sum_or_zero
from boroscope.functions.parsing import is_blank
from boroscope.operators.columns import union_by_name
from boroscope.operators.dedupe import VERSION_COLUMN
from boroscope.sources.cache import cache_label
from boroscope.sources.feeds import FEEDS, Feed, record_schema
from boroscope.sources.landing import (
    CORRUPT_RECORD_COLUMN,
    RAW_LINE_COLUMN,
    LINE_NUMBER_COLUMN,
    get_line_number_offset,
    with_line_numbers,
    parse_lines,
)
from boroscope.sources.store import DELTA, Commit, Table
from boroscope.sources.tables import CACHE_FOLDER
from boroscope.streaming.job import StreamJob
from boroscope.workspace import run_concurrently

_ALL_FEEDS_SCHEMA = record_schema(
    dict.fromkeys(name for feed in FEEDS.values() for name in feed.fields)
)


class LandingIngest(StreamJob):
    """Appends records to their feed's cache, quarantines corrupt lines and counts blank lines.

    The input stream must have ``feed``, ``file_name`` and ``raw_line`` columns. ``FeedCache`` can
    read the caches from ``<folder>/cache``.
    """

    # Number of similarly sized commit directories to compact into one.
    fan_in = 16

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.caches = {name: self.table(CACHE_FOLDER, name) for name in FEEDS}
        self.quarantine = self.table("quarantine")
        self._blanks = self.table("blank_lines")

    def prepare(self, raw_df: DataFrame) -> DataFrame:
        return raw_df.filter(col("feed").isin(*FEEDS)).select(
            "feed", "file_name", RAW_LINE_COLUMN
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Parse the batch once with the combined feed schema and route rows to their tables.

        Blank line counts are committed last. That commit's label stores the line number offset.
        """
        prior_commits = [
            commit for commit in self._blanks.history() if commit.number < batch_id
        ]
        offset = int(prior_commits[-1].label) if prior_commits else 0
        is_blank_line = is_blank(col(RAW_LINE_COLUMN))
        lines_df = with_line_numbers(batch_df, offset).withColumns(
            {
                "is_blank": is_blank_line,
                RAW_LINE_COLUMN: when(is_blank_line, "{}").otherwise(
                    col(RAW_LINE_COLUMN)
                ),
            }
        )
        parsed_df = parse_lines(lines_df, _ALL_FEEDS_SCHEMA).persist()

        def cache_records(feed: Feed) -> int:
            line_number_cols = [LINE_NUMBER_COLUMN] * (VERSION_COLUMN in feed.fields)
            is_record = (
                (col("feed") == feed.name)
                & isnull(CORRUPT_RECORD_COLUMN)
                & ~col("is_blank")
            )
            records_df = parsed_df.filter(is_record).select(
                *feed.fields, CORRUPT_RECORD_COLUMN, "file_name", *line_number_cols
            )
            cache = self.caches[feed.name]
            commit = self._append(cache, records_df, batch_id, cache_label(feed.schema))
            # A prior attempt may have committed with different partitioning and line numbers.
            return (
                get_line_number_offset(cache.read([commit])) if line_number_cols else 0
            )

        try:
            offset = max(
                offset, *run_concurrently(self.spark, cache_records, FEEDS.values())
            )
            corrupt_df = parsed_df.select(
                "feed", "file_name", col(CORRUPT_RECORD_COLUMN).alias(RAW_LINE_COLUMN)
            )
            self._append(
                self.quarantine, corrupt_df.filter(isnotnull(RAW_LINE_COLUMN)), batch_id
            )
            blank_counts_df = (
                parsed_df.filter("is_blank").groupBy("feed", "file_name").count()
            )
            self._append(self._blanks, blank_counts_df, batch_id, str(offset))
        finally:
            parsed_df.unpersist()

    def _append(
        self, table: Table, df: DataFrame, batch_id: int, label: str = ""
    ) -> Commit:
        commit = table.commit(df, DELTA, batch_id, label)
        table.compact(self.fan_in)
        return commit

    def result(self) -> DataFrame:
        """Return cached, quarantined and blank line counts per feed and file."""
        cached_dfs = (
            cache.read()
            .select("file_name")
            .withColumns({"feed": lit(name), "cached_rows": lit(1)})
            for name, cache in self.caches.items()
        )
        corrupt_df = self.quarantine.read().withColumn("corrupt_rows", lit(1))
        blank_counts_df = self._blanks.read().withColumnRenamed("count", "blank_rows")
        count_cols = ("cached_rows", "corrupt_rows", "blank_rows")
        return (
            union_by_name([*cached_dfs, corrupt_df, blank_counts_df])
            .groupBy("feed", "file_name")
            .agg(*(sum_or_zero(name).alias(name) for name in count_cols))
        )
