"""Parquet tables with atomic, idempotent commits.

Each write goes to a new numbered subdirectory of the table and becomes visible only after Spark
writes its ``_SUCCESS`` marker. Readers never see partial writes, retries with the same commit
number are skipped, and nothing is overwritten or renamed, so an interrupted job cannot corrupt or
duplicate data. Concurrent writers are not supported.
"""

import re
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from boroscope.sources import files

FULL, DELTA = "full", "delta"
MARK_SUCCESS_SETTING = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
Aggregator = Callable[[DataFrame], DataFrame]

# A compacted commit of kind ``since7`` contains the deltas from commit 7 through its own number.
_SINCE = "since"
_COMMIT_NAME_PATTERN = re.compile(rf"(\d+)-({FULL}|{DELTA}|{_SINCE}\d+)-(\w*)-\w+")


@dataclass(frozen=True, order=True)
class Commit:
    """A completed write: either a table snapshot (``full``) or appended rows (``delta``)."""

    number: int
    kind: str
    label: str
    path: str

    @property
    def first_number(self) -> int:
        """The earliest commit number covered by this commit, or -1 for a snapshot."""
        if self.kind.startswith(_SINCE):
            return int(self.kind.removeprefix(_SINCE))
        return self.number if self.kind == DELTA else -1


def _get_active_commits(commits: Sequence[Commit]) -> list[Commit]:
    active = []
    for commit in sorted(
        commits, key=lambda commit: (-commit.number, commit.first_number)
    ):
        if not active or commit.number < active[-1].first_number:
            active.append(commit)
    return active[::-1]


class Table:
    """A Parquet table consisting of the latest full snapshot and all subsequent deltas.

    Superseded commits are retained by default. Long-running writers can set ``grace`` to delete
    directories written by this instance once they have been superseded for that many commits,
    giving readers time to finish. Directories from other writers or earlier runs are never deleted.
    """

    def __init__(self, spark: SparkSession, path: str, grace: int | None = None):
        self.spark = spark
        self.path = str(path)
        self._grace = grace
        self._written: dict[Commit, StructType] = {}

    def history(self) -> list[Commit]:
        """Return all completed commits, oldest first."""
        return self._finished(prefix="")

    def current(self) -> list[Commit]:
        """Return the active commits, or an empty list if the table has never been written."""
        return _get_active_commits(self.history())

    def last_number(self) -> int:
        """Return the latest completed commit number, or -1 if there are no commits."""
        return max((commit.number for commit in self.history()), default=-1)

    def is_labelled(self, label: str) -> bool:
        """Return whether the table exists and its latest commit has the given label."""
        return any(commit.label == label for commit in self.history()[-1:])

    def read(self, commits: Sequence[Commit] | None = None) -> DataFrame:
        """Read the current table, or only the given commits, which must share a schema."""
        commits = self.current() if commits is None else commits
        if not commits:
            raise FileNotFoundError(f"No finished write in {self.path}")
        reader = self.spark.read
        if schema := self._written.get(commits[-1]):
            reader = reader.schema(schema)
        return reader.parquet(*(files.escape_glob(commit.path) for commit in commits))

    def replace(self, df: DataFrame, label: str = "") -> DataFrame:
        """Replace the table contents with ``df`` and return the stored rows.

        ``label`` is a single word identifying the source data, checked by ``is_labelled``.
        """
        return self.read([self.commit(df, FULL, self.last_number() + 1, label)])

    def commit(self, df: DataFrame, kind: str, number: int, label: str = "") -> Commit:
        """Write ``df`` unless a completed commit with this kind and number already exists."""
        prefix = f"{number:08d}-{kind}-"
        if existing := self._finished(prefix):
            return existing[0]
        path = files.join(self.path, f"{prefix}{label}-{uuid.uuid4().hex[:12]}")
        self._save(df.write.option(MARK_SUCCESS_SETTING, True), path)
        commit = Commit(number, kind, label, path)
        self._written[commit] = df.schema
        if self._grace is not None:
            self._remove_own_commits(superseded_by=number - self._grace)
        return commit

    def compact(self, fan_in: int = 16, tiers: int = 3) -> None:
        """Compact the latest deltas into one directory when a tier reaches ``fan_in`` commits.

        Call after each consecutively numbered delta to keep the directory count low. Each row is
        rewritten at most ``tiers`` times, so the cost per call does not grow with the history.
        """
        active = self.current()
        end = active[-1].number + 1
        span = max(fan_in**tier for tier in range(tiers + 1) if end % fan_in**tier == 0)
        to_compact = [commit for commit in active if commit.first_number >= end - span]
        if len(to_compact) > 1:
            kind = f"{_SINCE}{to_compact[0].first_number}"
            self.commit(
                self.read(to_compact), kind, to_compact[-1].number, to_compact[-1].label
            )

    def _remove_own_commits(self, superseded_by: int) -> None:
        candidates = [
            commit for commit in self._written if commit.number <= superseded_by
        ]
        for commit in sorted(set(candidates) - set(_get_active_commits(candidates))):
            files.remove_folder(self.spark, commit.path)
            del self._written[commit]

    def _finished(self, prefix: str) -> list[Commit]:
        commits = {}
        for name in sorted(files.list_completed_folders(self.spark, self.path, prefix)):
            if match := _COMMIT_NAME_PATTERN.fullmatch(name):
                commit = Commit(
                    int(match[1]), match[2], match[3], files.join(self.path, name)
                )
                commits.setdefault((commit.number, commit.kind), commit)
        return sorted(commits.values())

    def _save(self, writer: DataFrameWriter, path: str) -> None:
        writer.parquet(path)


class AggregateTable:
    """A table of aggregates updated incrementally, one batch at a time.

    ``aggregator`` merges rows with the same grouping key, for example by summing counts, and must
    give the same result however the rows are batched. Up to ``max_deltas`` batches are stored as
    deltas and merged on read. With ``max_deltas=0``, stored rows are always fully aggregated.
    """

    def __init__(self, table: Table, aggregator: Aggregator, max_deltas: int = 0):
        self.table = table
        self._fold = aggregator
        self._max_deltas = max_deltas

    def add(self, df: DataFrame, number: int) -> bool:
        """Add batch ``number``. Return False without writing if it was already committed."""
        commits = self.table.current()
        if not commits:
            self.table.commit(self._fold(df), FULL, number)
        elif commits[-1].number >= number:
            return False
        elif len(commits) > self._max_deltas:
            self.table.commit(
                self._fold(self.table.read(commits).unionByName(df)), FULL, number
            )
        else:
            self.table.commit(self._fold(df), DELTA, number)
        return True

    def read(self) -> DataFrame:
        """Return the aggregates across all committed batches."""
        commits = self.table.current()
        df = self.table.read(commits)
        return df if len(commits) == 1 else self._fold(df)


def make_sum_aggregator(
    keys: Sequence[str], count_col: str, *amount_cols: str
) -> Aggregator:
    """Build an aggregator that sums signed counts and amounts and drops zero-count groups."""

    def aggregate(df: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in (count_col, *amount_cols))
        return df.groupBy(*keys).agg(*sums).filter(col(count_col) != 0)

    return aggregate
