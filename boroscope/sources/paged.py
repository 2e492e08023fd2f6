"""Download feeds from a source that uses offset-based pagination.

A *pull* requests up to ``row_limit`` records of a feed, ``page_size`` at a time. An *answer* is
the HTTP response for one offset; an offset can have several responses, or only failed ones. The
end of each pull is found by aggregation rather than by iterating over its pages, so even a single
very large pull is distributed across the cluster.
"""

import logging

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    flatten,
    from_json,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    max_by,
    min_by,
    posexplode_outer,
    size,
    try_mod,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from boroscope.functions.arithmetic import sum_or_zero
from boroscope.functions.strict_json import (
    StrictJsonParser,
    extract_first_objects,
    has_lossy_number,
    escape_numbers,
    unescape_numbers,
)
from boroscope.operators.columns import (
    named_struct,
    create_empty_df,
    union_by_name,
    with_non_null_columns,
)
from boroscope.sources import files
from boroscope.sources.feeds import FEEDS, get_feed
from boroscope.sources.landing import RAW_LINE_COLUMN, string_schema
from boroscope.sources.store import DELTA, FULL, Commit, Table
from boroscope.workspace import materialize, materialize_with_metrics

log = logging.getLogger(__name__)

REJECTED = "rejected"
FAILED = "failed"
COMPLETE = "complete"
LIMIT_REACHED = "limit_reached"
STATES = (COMPLETE, LIMIT_REACHED, FAILED, REJECTED)
# Maximum number of pull IDs to broadcast in a join.
MAX_BROADCAST_PULLS = 2_000_000

# ``commits`` lists the numbers of the commits that contain the pull's pages.
_PROGRESS_SCHEMA = (
    "pull_id bigint, feed string, state string, pages bigint, records bigint, "
    "resume_offset bigint, commits array<int>"
)


def select_contiguous_pages(open_pulls: DataFrame, answers: DataFrame) -> DataFrame:
    """Select each pull's contiguous pages, from ``resume_offset`` to its end or the first gap.

    ``taken`` is the number of records used from a page, and ``ending`` is the pull's final state,
    set on its last page. A page can be too large for one row, so it is exploded into ``index`` and
    ``record`` (null for an empty page). Responses for other pulls are not parsed.
    """
    # Materialize the inputs joined on pull_id so adaptive execution can split a skewed pull.
    open_pulls, counts = materialize_with_metrics(open_pulls, pulls=count("*"))
    answers = _filter_by_pulls(answers, open_pulls, counts["pulls"])
    offset = col("page_offset")
    page_size = col("page_size")
    row_limit = col("row_limit")
    record_count = least("size", page_size, row_limit - offset).cast("int")
    final_state = when(offset + record_count >= row_limit, LIMIT_REACHED).when(
        record_count < page_size, COMPLETE
    )
    is_in_range = offset.between(col("resume_offset"), row_limit - 1)
    candidate_pages = materialize(
        _get_latest_valid_responses(answers)
        .join(open_pulls, "pull_id")
        .filter(is_in_range & (try_mod(offset, page_size) == 0))
        .withColumns({"taken": record_count, "ending": final_state})
        .select("pull_id", "feed", "page_offset", "page_id", "taken", "ending")
    )

    # A pull reads its resume offset and the offset after each full page. It stops at the first of
    # these whose page is missing or final.
    page_boundaries = array(
        named_struct(offset=offset, goes_on=isnull("ending")),
        named_struct(offset=offset + col("taken"), goes_on=False),
    )
    start_offsets = open_pulls.select("pull_id", "resume_offset", lit(False))
    stop_offsets = materialize(
        candidate_pages.select("pull_id", inline(page_boundaries))
        .union(start_offsets)
        .groupBy("pull_id", "offset")
        .agg(bool_or("goes_on").alias("goes_on"))
        .filter(~col("goes_on"))
        .groupBy("pull_id")
        .agg(F.min("offset").alias("stop"))
    )
    records = extract_first_objects(col("body"), col("taken"))
    exploded_records = posexplode_outer(records).alias("index", "record")
    # The hint avoids broadcasting the bodies, which are far larger than their compressed files.
    return (
        candidate_pages.join(stop_offsets, "pull_id")
        .filter(offset <= col("stop"))
        .hint("shuffle_hash")
        .join(answers.select("page_id", "body"), "page_id")
        .select("pull_id", "feed", "page_offset", "taken", "ending", exploded_records)
    )


def _filter_by_pulls(rows: DataFrame, pulls: DataFrame, pull_count: int) -> DataFrame:
    pull_ids = pulls.select("pull_id")
    should_broadcast = pull_count <= MAX_BROADCAST_PULLS
    return rows.join(
        broadcast(pull_ids) if should_broadcast else pull_ids, "pull_id", "left_semi"
    )


def _is_valid_pull() -> Column:
    return col("feed").isin(*FEEDS) & (col("page_size") >= 1) & (col("row_limit") >= 1)


def _is_finished() -> Column:
    return col("state").isin(COMPLETE, LIMIT_REACHED)


def with_page_size(answers: DataFrame) -> DataFrame:
    """Add ``size``, the record count of each valid response (HTTP 200 with an array of objects)."""
    parser = StrictJsonParser(ArrayType(StructType()))
    parsed = col("parsed")
    body = coalesce(when(col("http_status") == 200, col("body")), lit("null"))
    return (
        with_non_null_columns(answers, parsed=parser.parse(body))
        .withColumn("size", when(parser.is_valid(parsed), size(parser.value(parsed))))
        .drop("parsed")
    )


def _get_latest_valid_responses(answers: DataFrame) -> DataFrame:
    """Return the ``page_id`` and ``size`` of the latest valid response per pull and offset."""
    return (
        with_page_size(answers)
        .filter(isnotnull("size"))
        .groupBy("pull_id", "page_offset")
        .agg(F.max("page_id").alias("page_id"), max_by("size", "page_id").alias("size"))
    )


class _JsonLinesFiles(Table):
    """A table whose commits are stored as JSON lines, partitioned by feed."""

    def _save(self, writer: DataFrameWriter, path: str) -> None:
        writer.partitionBy("feed").text(path)


class DownloadStore:
    """Persistent state of all pulls: accepted pages, progress and landed records.

    Pages are the source of truth; progress and landed records are derived from them and recovered
    after an interruption. A pull's records land atomically in one commit, only after the pull has
    finished. Each landed line is a single record, exactly as received.

    Resuming reads the progress table (one row per pull) and only the pages that are new or belong
    to a pull that has just finished. Reading a feed with no landed records raises an error unless
    ``allow_empty`` is set.
    """

    def __init__(self, spark: SparkSession, path: str, allow_empty: bool = False):
        self._spark = spark
        self._allow_empty = allow_empty
        self._pages = Table(spark, files.join(path, "pages"))
        self._progress = Table(spark, files.join(path, "progress"))
        self._landed = _JsonLinesFiles(spark, files.join(path, "landed"))

    def progress(self) -> DataFrame:
        """Return ``state``, ``pages``, ``records`` and ``resume_offset`` for every stored pull.

        Unfinished pulls are reported as failed.
        """
        return self._stored_progress().drop("commits")

    def open_pulls(self, pulls: DataFrame) -> DataFrame:
        """Return the valid, unfinished pulls with their ``pages`` and ``resume_offset``."""
        self._catch_up(pulls)
        progress = self._stored_progress().select(
            "pull_id", "state", "pages", "resume_offset"
        )
        return (
            pulls.filter(_is_valid_pull())
            .select("pull_id", "feed", "row_limit", "page_size")
            .join(progress, "pull_id", "left")
            .filter(~_is_finished().eqNullSafe(True))
            .drop("state")
            .fillna(0, ["pages", "resume_offset"])
        )

    def advance(self, pulls: DataFrame, answers: DataFrame) -> DataFrame:
        """Advance unfinished pulls using the responses in ``answers``, and land those that finish.

        ``pulls`` has ``pull_id``, ``feed``, ``row_limit`` and ``page_size``. ``answers`` has a
        unique ``page_id``, ``pull_id``, ``page_offset``, ``http_status`` and ``body``. Returns the
        stored progress of these pulls.
        """
        new_pages = select_contiguous_pages(self.open_pulls(pulls), answers)
        self._pages.commit(new_pages, DELTA, self._pages.last_number() + 1)
        self._catch_up(pulls)
        return self.progress().join(pulls, "pull_id", "left_semi")

    def lines(self, feed_name: str) -> DataFrame:
        """Return the landed lines of a feed's finished pulls in ``raw_line``, in commit order."""
        partition_dir = f"feed={get_feed(feed_name).name}"
        paths = [
            files.join(commit.path, partition_dir) for commit in self._landed.history()
        ]
        existing_paths = [
            files.escape_glob(path) for path in paths if files.exists(self._spark, path)
        ]
        if existing_paths:
            return union_by_name(map(self._spark.read.text, existing_paths)).toDF(
                RAW_LINE_COLUMN
            )
        if self._allow_empty:
            return create_empty_df(self._spark, f"{RAW_LINE_COLUMN} string")
        raise FileNotFoundError(
            f"No finished pull has landed records of feed {feed_name!r}"
        )

    def landed_records(self) -> DataFrame:
        """Return each landed line as ``record``, with ``pull_id``, ``position`` and ``feed``."""
        finished_pulls = self.progress().filter(_is_finished())
        position = (col("page_offset") + col("index")).alias("position")
        return (
            self._pages.read()
            .filter(isnotnull("record"))
            .join(finished_pulls, "pull_id", "left_semi")
            .select("pull_id", position, "feed", "record")
        )

    def landed_keys(self) -> DataFrame:
        """Return ``landed_records`` with each record replaced by its key, as ``record_key``."""
        record = col("record")
        escaped_record = when(
            has_lossy_number(record), escape_numbers(record)
        ).otherwise(record)
        keys = from_json(
            escaped_record, string_schema([feed.key for feed in FEEDS.values()])
        )
        feed_keys = (
            when(col("feed") == name, keys[feed.key]) for name, feed in FEEDS.items()
        )
        return (
            self.landed_records()
            .withColumn("record", coalesce(*feed_keys))
            .withColumn("record_key", unescape_numbers(record))
            .drop("record")
        )

    def _stored_progress(self) -> DataFrame:
        current_commits = self._progress.current()
        return (
            self._progress.read(current_commits)
            if current_commits
            else create_empty_df(self._spark, _PROGRESS_SCHEMA)
        )

    def _catch_up(self, pulls: DataFrame) -> None:
        last_applied_number = self._progress.last_number()
        for commit in self._pages.history():
            if commit.number > last_applied_number:
                self._settle(commit, pulls)

    def _settle(self, commit: Commit, pulls: DataFrame) -> None:
        """Land the pulls finished by a commit of pages, and only then commit their progress."""
        is_newly_finished = _is_finished() & array_contains("commits", commit.number)
        progress, counts = materialize_with_metrics(
            self._progress_after(commit, pulls),
            finishing=count_if(is_newly_finished),
            resumed=count_if(is_newly_finished & (size("commits") > 1)),
            **{state: count_if(col("state") == state) for state in STATES},
        )
        if counts["finishing"]:
            finished_pulls = progress.filter(is_newly_finished)
            pages = self._pages.read(
                self._commits_of(finished_pulls) if counts["resumed"] else [commit]
            )
            records = _filter_by_pulls(pages, finished_pulls, counts["finishing"])
            self._landed.commit(
                records.select("feed", "record").dropna(), DELTA, commit.number
            )
        self._progress.commit(progress, FULL, commit.number)

        state_counts = {state: counts[state] for state in STATES}
        level = (
            logging.INFO
            if counts[COMPLETE] == sum(state_counts.values())
            else logging.WARNING
        )
        log.log(level, "Pulls by state: %s; see %s", state_counts, self._progress.path)

    def _commits_of(self, progress: DataFrame) -> list[Commit]:
        commit_numbers = {
            row[0] for row in progress.select(explode("commits")).distinct().collect()
        }
        return [
            commit
            for commit in self._pages.history()
            if commit.number in commit_numbers
        ]

    def _progress_after(self, commit: Commit, pulls: DataFrame) -> DataFrame:
        state = col("state")
        state_rank = array_position(lit(list(STATES)), state)
        initial_progress = pulls.select(
            "pull_id",
            "feed",
            when(_is_valid_pull(), FAILED).otherwise(REJECTED).alias("state"),
        )
        progress_updates = (
            self._pages.read([commit])
            .filter(isnull("index") | (col("index") == 0))
            .select("pull_id", "feed", "ending", lit(1), "taken")
            .toDF("pull_id", "feed", "state", "pages", "records")
            .withColumn("commits", lit([commit.number]))
            .fillna(FAILED, "state")
        )
        return (
            union_by_name([self._stored_progress(), initial_progress, progress_updates])
            .groupBy("pull_id")
            .agg(
                *(min_by(name, state_rank).alias(name) for name in ("feed", "state")),
                *(sum_or_zero(name).alias(name) for name in ("pages", "records")),
                flatten(collect_set("commits")).alias("commits"),
            )
            .withColumn("resume_offset", when(state == FAILED, col("records")))
        )
