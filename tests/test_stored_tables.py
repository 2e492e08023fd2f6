from random import Random
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, raise_error, when

from boroscope import catalog
from boroscope.service_requests.cleaning import REQUEST_CLEANER
from boroscope.service_requests.queries import monthly_trend_refresh
from boroscope.service_requests.register import MONTH_KEYS, RequestStore
from boroscope.sources import versioned
from boroscope.sources.store import (
    DELTA,
    FULL,
    AggregateTable,
    Table,
    make_sum_aggregator,
)
from boroscope.sources.versioned import VersionedTable
from boroscope.workspace import materialize, new_run_folder, get_shared_folder
from tests.awkward_city import make_edge_case_tables
from tests.comparison import assert_same_table, run_sql
from tests.rows import create_raw_df, collect_sorted_tuples
from tests.stops import Stopped, fail_from_nth_write


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, tmp_path / "with [odd] {name}")
    table.replace(spark.range(3))
    failing_column = when(col("id") < 99, 1).otherwise(raise_error("no"))
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        table.replace(spark.range(100).select(failing_column))
    assert collect_sorted_tuples(Table(spark, table.path).read()) == [(0,), (1,), (2,)]


def test_uncommitted_table_cannot_be_read(spark, tmp_path):
    with fail_from_nth_write(1), pytest.raises(Stopped):
        Table(spark, tmp_path).replace(spark.range(3))
    assert list(tmp_path.rglob("*.parquet"))
    with pytest.raises(FileNotFoundError):
        Table(spark, tmp_path).read()


def test_commit_is_idempotent_per_commit_number(spark, tmp_path):
    table = Table(spark, tmp_path)
    for commit_number in (0, 1, 1, 0):
        table.commit(
            spark.range(commit_number, commit_number + 1), DELTA, commit_number
        )
    assert collect_sorted_tuples(table.read()) == [(0,), (1,)]


def test_writer_deletes_only_its_own_commits_after_grace_period(spark, tmp_path):
    Table(spark, tmp_path).commit(spark.range(1), FULL, 0)
    table = Table(spark, tmp_path, grace=2)
    retained_commits = []
    for commit_number, kind in enumerate(
        [DELTA, FULL, DELTA, DELTA, FULL, DELTA, DELTA], start=1
    ):
        table.commit(
            spark.range(commit_number, commit_number + 1, numPartitions=1),
            kind,
            commit_number,
        )
        retained_commits.append(
            "".join(str(commit.number) for commit in table.history())
        )
    assert retained_commits == ["01", "012", "0123", "0234", "02345", "023456", "0567"]
    assert collect_sorted_tuples(table.read()) == [(5,), (6,), (7,)]


@pytest.mark.parametrize("max_deltas", [0, 2])
def test_aggregate_table_drops_empty_groups_and_ignores_replays(
    spark, tmp_path, max_deltas
):
    totals = AggregateTable(
        Table(spark, tmp_path), make_sum_aggregator(["key"], "n"), max_deltas
    )
    batches = [
        [("a", 2), (None, 1)],
        [("a", -2)],
        [(None, 1), ("b", 5)],
        [("b", 1)],
        [],
    ]
    for batch_id, rows in enumerate(batches):
        batch_df = spark.createDataFrame(rows, "key string, n long")
        assert totals.add(batch_df, batch_id)
        assert not totals.add(batch_df, batch_id)
        assert len(totals.table.current()) <= 1 + max_deltas
    assert collect_sorted_tuples(totals.read()) == [(None, 2), ("b", 6)]


@pytest.mark.parametrize("broadcast_keys", [0, 1_000])
def test_merge_keeps_latest_version_and_changes_propagate_to_totals(
    spark, tmp_path, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(versioned, "MAX_BROADCAST_KEYS", broadcast_keys)
    rng = Random(broadcast_keys)
    keys = [None, *"abcdefghijklmn"]
    versions = [(rng.choice(keys), n, rng.choice("xy")) for n in range(48)]
    rng.shuffle(versions)
    batches = [versions[:12], versions[12:24], [], versions[20:]]

    table = VersionedTable(Table(spark, tmp_path / "rows"), "key", max_deltas=1)
    totals = AggregateTable(
        Table(spark, tmp_path / "totals"), make_sum_aggregator(["side"], "sign")
    )
    for batch_id, batch in enumerate(batches):
        table.merge(
            spark.createDataFrame(batch, "key string, row_id long, side string")
        )
        if batch_id % 3 == 0:
            table.propagate(totals, lambda df: df.select("side", "sign"))

    def get_latest_by_key(rows):
        return {row[0]: row for row in sorted(rows, key=lambda row: row[1])}

    initial = get_latest_by_key(batches[0])
    final = get_latest_by_key(versions)
    change_types = {
        key: "unchanged" if final[key] == row else "updated"
        for key, row in initial.items()
    }
    assert table.read().count() == len(final)
    assert set(collect_sorted_tuples(table.read())) == set(final.values())
    assert set(collect_sorted_tuples(table.read_with_change())) == {
        (*row, change_types.get(key, "inserted")) for key, row in final.items()
    }
    assert collect_sorted_tuples(totals.read()) == collect_sorted_tuples(
        table.read().groupBy("side").count()
    )


@pytest.mark.parametrize("write", [1, 2])
def test_retrying_interrupted_merge_is_idempotent(spark, tmp_path, write):
    tables = make_edge_case_tables()
    initial_df = create_raw_df(spark, "service_requests", tables["service_requests"])
    updates_df = create_raw_df(spark, "request_updates", tables["request_updates"])
    RequestStore(spark, tmp_path).seed(initial_df)
    RequestStore(spark, tmp_path).refresh_monthly_counts()

    def merge_updates():
        store = RequestStore(spark, tmp_path)
        store.merge(updates_df)
        return store.requests.read(), store.refresh_monthly_counts()

    with fail_from_nth_write(write), pytest.raises(Stopped):
        merge_updates()
    expected_df = REQUEST_CLEANER.clean(initial_df.union(updates_df))
    for requests_df, monthly_counts_df in (merge_updates(), merge_updates()):
        assert collect_sorted_tuples(requests_df) == collect_sorted_tuples(expected_df)
        assert collect_sorted_tuples(monthly_counts_df) == collect_sorted_tuples(
            expected_df.groupBy(*MONTH_KEYS).count()
        )


def test_monthly_refresh_is_resumable_and_idempotent(spark, sample_tables, tmp_path):
    data_dir = sample_tables("sf0.001")
    for failing_write in (1, 2, 2, 2):
        with fail_from_nth_write(failing_write), pytest.raises(Stopped):
            monthly_trend_refresh(spark, data_dir, str(tmp_path))
    expected = run_sql(data_dir, catalog.build_statement("monthly_trend_refresh"))
    for _ in range(2):
        assert_same_table(
            monthly_trend_refresh(spark, data_dir, str(tmp_path)), expected
        )


def test_intermediate_data_uses_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert new_run_folder(spark, "job").startswith(checkpoint_dir)
    assert materialize(spark.range(3)).count() == 3
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_cluster_mode_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
