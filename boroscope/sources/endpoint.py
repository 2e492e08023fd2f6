"""Fetch paginated feeds over HTTP on the executors."""

import http.client
import time
import urllib.error
import urllib.request
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    greatest,
    least,
    lit,
    sequence,
    xxhash64,
)

from boroscope.functions.arithmetic import sum_or_zero
from boroscope.sources import files
from boroscope.sources.feeds import get_feed
from boroscope.sources.paged import FAILED, DownloadStore
from boroscope.workspace import materialize, pickle_module_by_value

PAGE_SIZE = 50_000
NO_LIMIT = 2**63 - 1
TOKEN_HEADER = "X-App-Token"
# Open-data portal pagination parameters, appended to URLs without an {offset} placeholder.
DEFAULT_PAGING = "$limit={limit}&$offset={offset}&$order=:id"

_RESPONSE_SCHEMA = (
    "page_id bigint, pull_id bigint, page_offset bigint, http_status int, body string"
)

pickle_module_by_value(__name__)


@dataclass(frozen=True)
class Endpoint:
    """A feed's HTTP endpoint. ``url`` may contain ``{offset}`` and ``{limit}`` placeholders."""

    url: str
    token: str | None = field(default=None, repr=False)
    timeout_seconds: float = 60
    attempts: int = 4
    first_pause_seconds: float = 1

    def request(self, offset: int, limit: int) -> urllib.request.Request:
        """Build the HTTP request for one page."""
        url = self.url
        if "{offset}" not in url:
            url += ("&" if "?" in url else "?") + DEFAULT_PAGING
        url = url.replace("{offset}", str(offset)).replace("{limit}", str(limit))
        request = urllib.request.Request(url, headers={"Accept": "application/json"})
        if self.token:
            request.add_unredirected_header(TOKEN_HEADER, self.token)
        return request

    def fetch(self, offset: int, limit: int) -> tuple[int | None, str | None]:
        """Fetch one page and return its HTTP status and body.

        Timeouts, throttling and server errors are retried with exponential backoff.
        """
        status = None
        for attempt in range(self.attempts):
            if attempt:
                time.sleep(self.first_pause_seconds * 2 ** (attempt - 1))
            try:
                request = self.request(offset, limit)
                with urllib.request.urlopen(
                    request, timeout=self.timeout_seconds
                ) as response:
                    return response.status or 200, response.read().decode("utf-8-sig")
            except urllib.error.HTTPError as error:
                status = error.code
                if status < 500 and status != http.HTTPStatus.TOO_MANY_REQUESTS:
                    break
            except (OSError, http.client.HTTPException, UnicodeDecodeError):
                status = None
        return status, None


def create_pulls(
    spark: SparkSession,
    endpoints: Mapping[str, Endpoint],
    row_limit: int | None = None,
    page_size: int = PAGE_SIZE,
    snapshot_label: str = "",
) -> DataFrame:
    """Create one pull per feed. ``pull_id`` is deterministic, so repeating a pull resumes it.

    Without a ``row_limit``, the entire source is read. A new ``snapshot_label``, such as today's
    date, starts a fresh download.
    """
    pull_rows = []
    limit = NO_LIMIT if row_limit is None else row_limit
    for name, endpoint in endpoints.items():
        pull_id = (
            int(files.digest(name, endpoint.url, limit, page_size, snapshot_label), 16)
            >> 1
        )
        pull_rows.append((pull_id, get_feed(name).name, limit, min(page_size, limit)))
    return spark.createDataFrame(
        pull_rows, "pull_id bigint, feed string, row_limit bigint, page_size int"
    )


def download(
    store: DownloadStore,
    pulls: DataFrame,
    endpoints: Mapping[str, Endpoint],
    connections: int = 8,
) -> DataFrame:
    """Fetch pages until all pulls finish or stop advancing, and return their progress.

    The size of a feed is not known in advance, so pages are fetched in rounds. Each round requests
    as many pages as the pull has read so far, which limits both rounds and wasted requests.
    At most ``connections`` requests run concurrently.
    """
    previous_page_count = None
    while True:
        planned_pages = _plan_next_pages(
            store.open_pulls(pulls), connections
        ).repartition(connections)
        responses = planned_pages.mapInArrow(
            partial(_fetch_pages, dict(endpoints)), _RESPONSE_SCHEMA
        )
        progress = store.advance(pulls, materialize(responses))
        unfinished_count, page_count = progress.agg(
            count_if(col("state") == FAILED), sum_or_zero("pages")
        ).first()
        if not unfinished_count or page_count == previous_page_count:
            return progress
        previous_page_count = page_count


def _plan_next_pages(open_pulls: DataFrame, min_pages: int) -> DataFrame:
    start = col("resume_offset")
    page_size = col("page_size").cast("long")
    end = least(start + greatest("pages", lit(min_pages)) * page_size, "row_limit")
    return open_pulls.select(
        "pull_id",
        "feed",
        "page_size",
        explode(sequence(start, end - 1, page_size)).alias("page_offset"),
    ).withColumn("page_id", xxhash64("pull_id", "page_offset"))


def _fetch_pages(
    endpoints: Mapping[str, Endpoint], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Fetch pages, yielding one response per batch since a page can be tens of megabytes."""
    for batch in batches:
        for page in batch.to_pylist():
            status, body = endpoints[page["feed"]].fetch(
                page["page_offset"], page["page_size"]
            )
            yield pa.record_batch(
                {
                    **{
                        name: [page[name]]
                        for name in ("page_id", "pull_id", "page_offset")
                    },
                    "http_status": pa.array([status], pa.int32()),
                    "body": pa.array([body], pa.string()),
                }
            )
