import io
import json
import urllib.error
from unittest.mock import patch

import pytest

from boroscope.sources import paged
from boroscope.sources.endpoint import Endpoint, download, create_pulls
from boroscope.sources.paged import DownloadStore
from boroscope.sources.store import Table
from tests.rows import create_raw_df, collect_sorted_tuples
from tests.stops import Stopped, fail_from_nth_write

RECORDS = [
    {"id": str(n), "note": 'O\'Hare "é"\n', "place": {"ring": [n]}} for n in range(7)
]
PROGRESS_COLUMNS = ("pull_id", "state", "pages", "records", "resume_offset")


@pytest.fixture
def pulls(spark):
    pull_specs = [(1, "traffic", 100), (2, "traffic", 3), (3, "permits", 5)]
    rows = (
        {"pull_id": n, "feed": f, "row_limit": limit, "page_size": 2}
        for n, f, limit in pull_specs
    )
    return create_raw_df(spark, "feed_pulls", rows)


def answers(spark, offsets, source_records=RECORDS):
    rows = (
        {
            "page_id": 100 * pull_id + offset,
            "pull_id": pull_id,
            "page_offset": offset,
            "http_status": 200,
            "body": json.dumps(source_records[offset : offset + 2], indent=2),
        }
        for pull_id in (1, 2, 3)
        for offset in offsets
    )
    return create_raw_df(spark, "feed_pages", rows)


def landed(store):
    """Return the landed records for each pull, in source order."""
    landed_df = store.landed_records()
    records_by_pull = {}
    assert collect_sorted_tuples(landed_df, "record") == collect_sorted_tuples(
        store.lines("traffic")
    )
    for pull_id, _, line in collect_sorted_tuples(
        landed_df, "pull_id", "position", "record"
    ):
        records_by_pull.setdefault(pull_id, []).append(json.loads(line))
    return records_by_pull


@pytest.mark.parametrize("broadcast_pulls", [0, 1_000])
def test_restart_resumes_failed_pulls_and_skips_finished_pulls(
    spark, tmp_path, monkeypatch, caplog, pulls, broadcast_pulls
):
    monkeypatch.setattr(paged, "MAX_BROADCAST_PULLS", broadcast_pulls)
    progress = DownloadStore(spark, tmp_path).advance(pulls, answers(spark, [0, 2, 6]))
    assert collect_sorted_tuples(progress, *PROGRESS_COLUMNS) == [
        (1, "failed", 2, 4, 4),
        (2, "limit_reached", 2, 3, None),
        (3, "rejected", 0, 0, None),
    ]
    assert "'failed': 1, 'rejected': 1" in caplog.text
    assert landed(DownloadStore(spark, tmp_path)) == {2: RECORDS[:3]}

    modified_records = [{"id": "changed"}] * 4 + RECORDS[4:]
    for _ in range(2):
        store = DownloadStore(spark, tmp_path)
        progress = store.advance(pulls, answers(spark, [2, 4, 6], modified_records))
        assert collect_sorted_tuples(progress, *PROGRESS_COLUMNS)[0] == (
            1,
            "complete",
            4,
            7,
            None,
        )
        assert landed(store) == {1: RECORDS, 2: RECORDS[:3]}


def test_interrupted_landing_write_is_hidden_and_recovered_on_restart(
    spark, tmp_path, pulls
):
    with fail_from_nth_write(1, paged._JsonLinesFiles), pytest.raises(Stopped):
        DownloadStore(spark, tmp_path).advance(pulls, answers(spark, [0, 2, 4, 6]))
    store = DownloadStore(spark, tmp_path)
    with pytest.raises(FileNotFoundError, match="No finished pull"):
        store.lines("traffic")
    store.advance(pulls, answers(spark, []))
    assert landed(store) == {1: RECORDS, 2: RECORDS[:3]}


def test_landed_records_preserve_raw_json(spark, tmp_path, pulls):
    raw_records = [
        '{"id":12345678.5,"vol":12345678.0,"n":[1e3,{"x":-0}],"long":0.12345678901234567890123}',
        '{ "id": "a: 1.50]", "_position":77,"_pull_id":9, "s": "\\u00e9\\/}\\"{" }',
        '{"id":0.10,"deep":' + '{"n":' * 50 + "1e0" + "}" * 51,
    ]
    bodies = enumerate(
        [f"[{raw_records[0]},\r\n {raw_records[1]}]", f"[{raw_records[2]}]"]
    )
    fields = {"pull_id": 1, "http_status": 200}
    pages = [
        {"page_id": n, "page_offset": 2 * n, "body": body, **fields}
        for n, body in bodies
    ]
    store = DownloadStore(spark, tmp_path)
    store.advance(pulls, create_raw_df(spark, "feed_pages", pages))
    assert collect_sorted_tuples(store.lines("traffic")) == sorted(zip(raw_records))
    assert collect_sorted_tuples(
        store.landed_keys(), "pull_id", "position", "record_key"
    ) == [
        (1, 0, "12345678.5"),
        (1, 1, "a: 1.50]"),
        (1, 2, "0.10"),
    ]


def test_advance_preserves_other_pulls_without_reading_their_pages(
    spark, tmp_path, pulls
):
    all_responses = answers(spark, [0, 2, 4, 6])
    DownloadStore(spark, tmp_path).advance(
        pulls.filter("pull_id = 2"), answers(spark, [0])
    )
    DownloadStore(spark, tmp_path).advance(pulls.filter("pull_id = 1"), all_responses)

    store = DownloadStore(spark, tmp_path)
    with (
        patch.object(paged, "with_page_size", wraps=paged.with_page_size) as parse_spy,
        patch.object(Table, "read", autospec=True, side_effect=Table.read) as read_spy,
    ):
        progress = store.advance(pulls.filter("pull_id = 2"), all_responses)
    assert collect_sorted_tuples(progress, *PROGRESS_COLUMNS) == [
        (2, "limit_reached", 2, 3, None)
    ]
    assert collect_sorted_tuples(store.progress(), "pull_id", "records") == [
        (1, 7),
        (2, 3),
    ]
    assert set(collect_sorted_tuples(parse_spy.call_args.args[0], "pull_id")) == {(2,)}
    page_reads = [
        args[1] for args, _ in read_spy.call_args_list if args[0].path.endswith("pages")
    ]
    assert {commit.number for commits in page_reads for commit in commits} == {0, 2}


def test_pull_row_limit_defaults_to_unlimited(spark):
    endpoints = {"traffic": Endpoint("file:///made-up")}
    assert create_pulls(spark, endpoints).first()["row_limit"] > 10**18
    assert create_pulls(spark, endpoints, row_limit=7).first()["row_limit"] == 7


def test_download_stops_at_missing_page_and_resumes_from_its_offset(spark, tmp_path):
    def write_pages(*offsets):
        for offset in offsets:
            (tmp_path / f"{offset}-2.json").write_text(
                json.dumps(RECORDS[offset : offset + 2])
            )

    endpoints = {
        "traffic": Endpoint(
            f"{tmp_path.as_uri()}/{{offset}}-{{limit}}.json", attempts=1
        )
    }
    store = DownloadStore(spark, tmp_path / "downloads")

    def run_download():
        pulls_df = create_pulls(spark, endpoints, page_size=2)
        return collect_sorted_tuples(
            download(store, pulls_df, endpoints, connections=2), *PROGRESS_COLUMNS[1:]
        )

    write_pages(0, 2, 6)
    assert run_download() == [("failed", 2, 4, 4)]
    write_pages(4)
    assert run_download() == [("complete", 4, 7, None)]
    assert list(landed(store).values()) == [RECORDS]


def test_request_includes_pagination_params_and_token():
    # The URL and token are dummy test values.
    endpoint = Endpoint(
        "https://data.example.org/feed.json?kind=x", token="made-up-token"
    )
    request = endpoint.request(offset=100, limit=50)
    assert request.full_url.endswith(
        "feed.json?kind=x&$limit=50&$offset=100&$order=:id"
    )
    assert request.get_header("X-app-token") == "made-up-token"
    assert "made-up-token" not in repr(endpoint)


@pytest.mark.parametrize(
    ("statuses", "expected"),
    [
        ([429, None, 200], (200, "[]")),
        ([404], (404, None)),
        ([503, 503, 503], (503, None)),
    ],
)
def test_retries_only_transient_errors(statuses, expected):
    def mock_response(status):
        if status is None:
            return TimeoutError()
        if status != 200:
            return urllib.error.HTTPError("", status, "", {}, None)
        response = io.BytesIO(b"[]")
        response.status = status
        return response

    endpoint = Endpoint(
        "https://data.example.org/feed.json", attempts=3, first_pause_seconds=0
    )
    with patch(
        "urllib.request.urlopen", side_effect=map(mock_response, statuses)
    ) as urlopen:
        assert endpoint.fetch(0, 10) == expected
    assert urlopen.call_count == len(statuses)
