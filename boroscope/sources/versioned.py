"""A stored table of the latest version of each key, with incremental updates to aggregates."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    inline,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
    xxhash64,
)

from boroscope.operators.columns import named_struct
from boroscope.operators.dedupe import VERSION_COLUMN, get_latest_per_key
from boroscope.sources.store import DELTA, FULL, Commit, AggregateTable, Table
from boroscope.workspace import materialize_with_metrics

# Broadcast a batch's key hashes (8 bytes each) up to this limit; larger batches are shuffled.
MAX_BROADCAST_KEYS = 2_000_000
REPLACED_COLUMN = "_replaced"


class VersionedTable:
    """Stores the row with the highest ``row_id`` per key, treating null as a single key.

    A merge writes a delta of the changed rows, each with its previous version, without rewriting
    or shuffling the rest. After ``max_deltas`` merges the table is compacted into a full snapshot
    to keep reads cheap.
    """

    def __init__(self, table: Table, key: str, max_deltas: int = 50):
        self.table = table
        self.key = key
        self._max_deltas = max_deltas

    def merge(self, versions: DataFrame, number: int | None = None) -> int:
        """Upsert rows, keeping the highest version of each key, and return the commit number.

        Merging is idempotent. If ``number`` is given, an already committed batch is skipped.
        """
        current_commits = self.table.current()
        last_number = current_commits[-1].number if current_commits else -1
        number = last_number + 1 if number is None else number
        if number <= last_number:
            return number

        latest_df = get_latest_per_key(versions, self.key)
        if not current_commits:
            self.table.commit(latest_df, FULL, number)
            return number
        self.table.commit(self._changes(latest_df, current_commits), DELTA, number)
        if len(current_commits) > self._max_deltas:
            self.table.commit(self.read(), FULL, number)
        return number

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        current_commits = self.table.current()
        base_df = self.table.read(current_commits[:1])
        if len(current_commits) == 1:
            return base_df
        changes_df = self.table.read(current_commits[1:]).drop(REPLACED_COLUMN)
        return self._overlay(
            base_df, changes_df, get_latest_per_key(changes_df, self.key)
        )

    def read_with_change(self) -> DataFrame:
        """Return the latest row for each key, with its ``change`` type since the first commit."""
        first_commit, *later_commits = self.table.history()
        base_df = self.table.read([first_commit]).withColumn("change", lit("unchanged"))
        if not later_commits:
            return base_df
        changes_df = self.table.read(
            [commit for commit in later_commits if commit.kind == DELTA]
        )
        row = struct(*changes_df.drop(REPLACED_COLUMN).columns)
        change = when(bool_or(isnull(REPLACED_COLUMN)), "inserted").otherwise("updated")
        latest_df = (
            changes_df.groupBy(self.key)
            .agg(
                max_by(row, struct(VERSION_COLUMN)).alias("row"), change.alias("change")
            )
            .select("row.*", "change")
        )
        return self._overlay(base_df, changes_df, latest_df)

    def propagate(
        self, totals: AggregateTable, aggregate_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Incrementally update ``totals`` with the commits it has not yet processed.

        ``aggregate_fn`` receives each commit's added rows with ``sign`` 1 and its replaced rows
        with ``sign`` -1. If the job stops between writing the two tables, the next call catches up.
        """
        last_applied = totals.table.last_number()
        for index, commit in enumerate(self.table.history()):
            if commit.number > last_applied and (index == 0 or commit.kind == DELTA):
                totals.add(aggregate_fn(self._signed(commit)), commit.number)

    def _changes(self, latest_df: DataFrame, commits: list[Commit]) -> DataFrame:
        """Return the inserts and updates in ``latest_df``, each with any row it replaces."""
        key = col(self.key)
        latest_df, stats = materialize_with_metrics(
            latest_df, count=count("*"), low=F.min(key), high=F.max(key)
        )
        stored_df = self.table.read(commits[:1])
        if len(commits) > 1:
            stored_df = stored_df.unionByName(
                self.table.read(commits[1:]).drop(REPLACED_COLUMN)
            )

        hashes_df = latest_df.select(xxhash64(key).alias("_hash"))
        if stats["count"] <= MAX_BROADCAST_KEYS:
            hashes_df = broadcast(hashes_df)
        # Stored files are sorted by key, so the range lets Parquet skip row groups and pages.
        matched_df = stored_df.filter(
            key.between(stats["low"], stats["high"]) | key.isNull()
        ).join(hashes_df, xxhash64(key) == col("_hash"), "left_semi")
        previous_df = get_latest_per_key(matched_df, self.key).select(
            struct("*").alias(REPLACED_COLUMN)
        )

        old_row = col(REPLACED_COLUMN)
        is_newer = coalesce(
            col(VERSION_COLUMN) > old_row[VERSION_COLUMN], isnotnull(VERSION_COLUMN)
        )
        return latest_df.join(
            previous_df, key.eqNullSafe(old_row[self.key]), "left"
        ).filter(old_row.isNull() | is_newer)

    def _overlay(
        self, base_df: DataFrame, changes_df: DataFrame, latest_df: DataFrame
    ) -> DataFrame:
        """Union ``latest_df`` with the rows of ``base_df`` whose keys are not in ``changes_df``."""
        changed_keys_df = changes_df.select(col(self.key).alias("_changed_key"))
        join_condition = col(self.key).eqNullSafe(col("_changed_key"))
        return base_df.join(changed_keys_df, join_condition, "left_anti").unionByName(
            latest_df
        )

    def _signed(self, commit: Commit) -> DataFrame:
        df = self.table.read([commit])
        if commit.kind == FULL:
            return df.withColumn("sign", lit(1))
        signed_rows = array(
            named_struct(
                row=struct(*df.schema[REPLACED_COLUMN].dataType.names), sign=1
            ),
            named_struct(row=col(REPLACED_COLUMN), sign=-1),
        )
        return (
            df.select(inline(signed_rows))
            .filter(isnotnull("row"))
            .select("row.*", "sign")
        )
