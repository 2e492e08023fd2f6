"""End-to-end city report: download uncached feeds, then cache, clean and analyse the data."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from boroscope.plans.reports import (
    ReportSettings,
    StoredTable,
    validate_feed_names,
    build_manifest,
    run_feed_report,
)
from boroscope.sources.cache import FeedCache
from boroscope.sources.feeds import FEEDS
from boroscope.sources.paged import FAILED, DownloadStore
from boroscope.workspace import run_concurrently


def get_uncached_pulls(
    pulls: DataFrame, cache: FeedCache, feed_names: Iterable[str]
) -> DataFrame | None:
    """Return the pulls for the uncached feeds in ``feed_names``, or ``None`` if all are cached.

    Pulls for unknown feeds are retained so that they are reported as rejected.
    """
    uncached = {
        name for name in validate_feed_names(feed_names) if not cache.is_ready(name)
    }
    return (
        pulls.filter(~col("feed").isin(*FEEDS.keys() - uncached)) if uncached else None
    )


def run_report_from_source(
    pulls: DataFrame,
    fetch: Callable[[DataFrame], object],
    downloads: DownloadStore,
    cache: FeedCache,
    output_dir: str,
    feed_names: Iterable[str] = tuple(FEEDS),
    settings: ReportSettings | None = None,
) -> DataFrame:
    """Run the report and return its manifest with each feed's ``cache`` and ``failed_pulls``.

    ``fetch`` advances the pulls in ``downloads``, which populates ``cache``. Each step persists its
    output and is skipped once complete, so rerunning resumes an interrupted run.
    """
    feeds = validate_feed_names(feed_names)
    if (uncached_pulls := get_uncached_pulls(pulls, cache, feeds)) is not None:
        fetch(uncached_pulls)

    def run_feed(feed_name: str) -> dict[str, StoredTable]:
        tables = run_feed_report(cache, feed_name, output_dir, settings)
        cached_df = cache.load(feed_name)
        return {"cache": StoredTable(cached_df, cached_df.count()), **tables}

    manifest_df = build_manifest(
        cache.spark, dict(zip(feeds, run_concurrently(cache.spark, run_feed, feeds)))
    )
    failed_count = count_if(col("state") == FAILED).alias("failed_pulls")
    failures_df = downloads.progress().groupBy("feed").agg(failed_count)
    return manifest_df.join(failures_df, "feed", "left").fillna(0, "failed_pulls")
