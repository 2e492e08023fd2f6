"""Test each streaming job with out-of-order rows, multiple batches and restarts after failures."""

import json
from random import Random
from unittest.mock import patch

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from boroscope import catalog
from boroscope.cli import main
from boroscope.sources.cache import FeedCache
from boroscope.sources.tables import read_table, stream_table
from boroscope.streaming import queries
from boroscope.streaming.boards import OpenRequestDashboard, SafetyIndexDashboard
from boroscope.streaming.ingest import LandingIngest
from boroscope.streaming.job import ROCKSDB_STATE_SETTINGS
from boroscope.streaming.summaries import (
    ComplaintBursts,
    HourlyComplaints,
    RollingTraffic,
)
from tests.awkward_city import make_edge_case_tables
from tests.comparison import assert_same_table, run_sql
from tests.rows import request, collect_sorted_tuples, parse_utc, write_tables
from tests.stops import Stopped, fail_from_nth_write

STREAMS = {
    "stream_landing_ingest": (LandingIngest, "landing_lines"),
    "stream_hourly_complaints": (HourlyComplaints, "service_requests"),
    "stream_rolling_traffic": (RollingTraffic, "traffic_counts"),
    "stream_complaint_bursts": (ComplaintBursts, "service_requests"),
    "stream_open_requests": (OpenRequestDashboard, "request_updates"),
    "stream_safety_index": (SafetyIndexDashboard, "collisions"),
}


def fail_before_checkpoint(job_class):
    """Patch the job to fail after writing a batch but before Spark commits it to the checkpoint."""
    process_batch = job_class.absorb

    def process_batch_then_fail(job, batch_df, batch_id):
        process_batch(job, batch_df, batch_id)
        if batch_id >= 0:
            raise Stopped(batch_id)

    return patch.object(job_class, "absorb", process_batch_then_fail)


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_reference_sql_after_failures_and_replays(spark, tmp_path, name):
    job_class, table_name = STREAMS[name]
    tables = make_edge_case_tables(seed=2)
    rows = tables.pop(table_name)
    Random(0).shuffle(rows)
    data_dir = write_tables(tmp_path / "data", **tables)

    def write_batch(part):
        write_tables(data_dir, f"part-{part}", **{table_name: rows[part::3]})

    def run_stream():
        return catalog.queries()[name](spark, data_dir, str(tmp_path / "work"))

    write_batch(0)
    assert_same_table(run_stream(), run_sql(data_dir, catalog.build_statement(name)))

    write_batch(1)
    for injected_failure in (fail_from_nth_write(1), fail_before_checkpoint(job_class)):
        with injected_failure, pytest.raises(StreamingQueryException, match="Stopped"):
            run_stream()
    write_batch(2)
    assert_same_table(run_stream(), run_sql(data_dir, catalog.build_statement(name)))


def collect_results_per_batch(spark, base_dir, query, table_name, batches, *columns):
    results = []
    for part, rows in enumerate(batches):
        data_dir = write_tables(base_dir / "data", f"part-{part}", **{table_name: rows})
        results.append(
            collect_sorted_tuples(
                query(spark, data_dir, str(base_dir / "work")), *columns
            )
        )
    return results


def test_late_arriving_request_merges_two_bursts(spark, tmp_path):
    def make_requests_at(*hours):
        return [
            request(hour, created_date=f"2024-01-01T{hour:02}:00") for hour in hours
        ]

    burst_sizes = collect_results_per_batch(
        spark,
        tmp_path,
        queries.stream_complaint_bursts,
        "service_requests",
        [make_requests_at(1, 3, 7, 8, 11), make_requests_at(5, 1)],
        "reports",
    )
    assert burst_sizes == [[(2,), (2,)], [(5,)]]


def test_stream_uses_rocksdb_state_store_and_restores_session_config(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", service_requests=[request(1)])
    queries.stream_hourly_complaints(spark, data_dir, str(tmp_path))
    assert list((tmp_path / "checkpoint" / "state").rglob("*.changelog"))
    assert not any(spark.conf.get(key, None) for key in ROCKSDB_STATE_SETTINGS)


def test_earlier_published_version_removes_request_from_late_count(spark, tmp_path):
    late_version = request(
        2, unique_key="a", published_at=parse_utc("2024-01-08T10:00:00.000001")
    )
    on_time_version = request(
        1, unique_key="a", published_at=parse_utc("2024-01-08T10:00:00")
    )
    counts = collect_results_per_batch(
        spark,
        tmp_path,
        queries.stream_hourly_complaints,
        "service_requests",
        [[late_version], [on_time_version]],
        "complaints",
        "late_complaints",
    )
    assert counts == [[(1, 1)], [(1, 0)]]


def test_dashboard_updates_oldest_open_request_and_drops_empty_groups(spark, tmp_path):
    initial_requests = [request(1, created_date="2023-01-01"), request(2)]
    write_tables(tmp_path / "data", service_requests=initial_requests)
    snapshots = collect_results_per_batch(
        spark,
        tmp_path,
        queries.stream_open_requests,
        "request_updates",
        [
            [request(3, unique_key="r1", closed_date="2024-02-01")],
            [
                request(4, unique_key="r2", agency=None),
                request(1, created_date="2023-01-01"),
            ],
        ],
    )
    oldest_created_at = parse_utc("2024-01-01T10:00:00")
    assert snapshots == [
        [("ROADS", "Queens", 1, oldest_created_at)],
        [(None, "Queens", 1, oldest_created_at)],
    ]


def test_ingest_caches_valid_records_and_quarantines_corrupt_lines(spark, tmp_path):
    # The second line is intentionally malformed.
    lines = [
        {"line_id": n, "feed": "traffic", "file_name": "a.jsonl", "raw_line": line}
        for n, line in enumerate(['{"id": "1"}', ' {"id": '])
    ]
    data_dir = write_tables(tmp_path / "data", landing_lines=lines)
    queries.stream_landing_ingest(spark, data_dir, str(tmp_path))
    assert collect_sorted_tuples(
        FeedCache(spark, tmp_path / "cache").load("traffic"), "id"
    ) == [("1",)]
    quarantine_df = LandingIngest(spark, tmp_path).quarantine.read()
    assert collect_sorted_tuples(quarantine_df) == [("traffic", "a.jsonl", ' {"id": ')]


def test_each_landing_file_is_ingested_once(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    work_dir = tmp_path / "work"
    ingest_args = ["ingest", "--landing", str(landing_dir), "--work", str(work_dir)]
    (landing_dir / "traffic" / "may").mkdir(parents=True)
    # The second line is intentionally malformed.
    (landing_dir / "traffic" / "a.jsonl").write_text('{"id": "1"}\n{"id":\n\n')
    (landing_dir / "traffic" / ".b.jsonl").write_text('{"id": "2"}\n')
    assert main(ingest_args) == 0

    (landing_dir / "traffic" / ".b.jsonl").rename(
        landing_dir / "traffic" / "may" / "b.jsonl"
    )
    (landing_dir / "requests.jsonl").write_text('{"unique_key": "r"}')
    assert main(ingest_args) == 0
    assert collect_sorted_tuples(LandingIngest(spark, work_dir).result()) == [
        ("requests", "requests.jsonl", 1, 0, 0),
        ("traffic", "a.jsonl", 1, 1, 1),
        ("traffic", "b.jsonl", 1, 0, 0),
    ]
    assert collect_sorted_tuples(
        read_table(spark, work_dir / "cache", "traffic_counts"), "id"
    ) == [("1",), ("2",)]


def test_later_file_updates_unversioned_records(spark, tmp_path):
    (tmp_path / "requests").mkdir()
    for file_name, statuses in (("b", ["Open", "Assigned"]), ("a", ["Closed"])):
        versions = (
            request(None, status=status, published_at=None) for status in statuses
        )
        (tmp_path / "requests" / file_name).write_text(
            "\n".join(map(json.dumps, versions))
        )
        assert (
            main(
                ["ingest", "--landing", str(tmp_path), "--work", str(tmp_path / "work")]
            )
            == 0
        )
    clean_df = catalog.queries()["clean_requests"](spark, tmp_path / "work")
    assert collect_sorted_tuples(clean_df, "status") == [("Closed",)]


def test_running_stream_deletes_superseded_commits(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(HourlyComplaints, "grace_batches", 1)
    monkeypatch.setattr(HourlyComplaints, "max_deltas", 1)
    for part in range(4):
        data_dir = write_tables(
            tmp_path / "data", f"part-{part}", service_requests=[request(part)]
        )
    job = HourlyComplaints(spark, tmp_path / "work")
    counts_df = job.catch_up(
        stream_table(spark, data_dir, "service_requests", files_per_batch=1)
    )
    assert collect_sorted_tuples(counts_df, "complaints") == [(4,)]
    assert [commit.number for commit in job.summary.table.history()] == [2, 3]


def test_ingest_reads_each_batch_once_and_compacts_commits(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(LandingIngest, "fan_in", 2)
    monkeypatch.setattr(LandingIngest, "grace_batches", 1)
    for part in range(9):
        line = {
            "feed": "requests",
            "file_name": "a",
            "raw_line": f'{{"status": "{part}"}}',
        }
        data_dir = write_tables(tmp_path / "data", f"part-{part}", landing_lines=[line])
    job = LandingIngest(spark, tmp_path / "work")
    query = job.start(stream_table(spark, data_dir, "landing_lines", files_per_batch=1))
    query.awaitTermination()

    assert sum(progress["numInputRows"] for progress in query.recentProgress) == 9
    cached_rows = collect_sorted_tuples(
        read_table(spark, tmp_path / "work", "service_requests"), "status", "row_id"
    )
    assert [status for status, _ in cached_rows] == list("012345678")
    assert len({version for _, version in cached_rows}) == 9
    for table in (job.quarantine, *job.caches.values()):
        assert [(commit.first_number, commit.number) for commit in table.history()] == [
            (0, 7),
            (8, 8),
        ]


def test_naive_published_at_timestamps_are_read_as_utc(spark, settings, tmp_path):
    timestamps = ["2024-01-08T10:00:00", "2024-01-08T10:00:00.000001"]
    rows = [
        request(n, published_at=parse_utc(ts).replace(tzinfo=None))
        for n, ts in enumerate(timestamps)
    ]
    rows = [row | {"closed_date": ""} for row in rows]
    pq.write_table(pa.Table.from_pylist(rows), tmp_path / "service_requests.parquet")
    with settings({"spark.sql.session.timeZone": "Asia/Tokyo"}):
        published_times = collect_sorted_tuples(
            read_table(spark, tmp_path, "service_requests"), "published_at"
        )
        counts_df = queries.stream_hourly_complaints(spark, tmp_path)
    assert published_times == [(parse_utc(ts),) for ts in timestamps]
    assert collect_sorted_tuples(counts_df, "complaints", "late_complaints") == [(2, 1)]
