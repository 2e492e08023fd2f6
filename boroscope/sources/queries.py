"""Download and ingestion jobs for the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from boroscope.service_requests.cleaning import REQUEST_CLEANER
from boroscope.sources import files
from boroscope.sources.cache import FeedCache
from boroscope.sources.feeds import REQUESTS, record_schema
from boroscope.sources.inference import cache_with_inferred_schemas
from boroscope.sources.landing import LandingFolder
from boroscope.sources.paged import DownloadStore
from boroscope.sources.tables import read_table
from boroscope.workspace import new_run_folder


def paged_feed_pull(
    spark: SparkSession, data_dir: str, work_dir: str = ""
) -> DataFrame:
    """Run the requested pulls against the recorded pages and return the landed record keys."""
    downloads = DownloadStore(spark, work_dir or new_run_folder(spark, "downloads"))
    downloads.advance(
        read_table(spark, data_dir, "feed_pulls"),
        read_table(spark, data_dir, "feed_pages"),
    )
    return downloads.landed_keys()


def paged_pull_resume(
    spark: SparkSession, data_dir: str, work_dir: str = ""
) -> DataFrame:
    """Return the progress of each pull, including the resume offset for failed pulls."""
    downloads = DownloadStore(spark, work_dir or new_run_folder(spark, "downloads"))
    return downloads.advance(
        read_table(spark, data_dir, "feed_pulls"),
        read_table(spark, data_dir, "feed_pages"),
    )


def ingest_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cache landed service requests with the fields needed for cleaning and flag corrupt lines."""
    run_dir = new_run_folder(spark, "ingest")
    landing = LandingFolder(spark, files.join(run_dir, "landing"))
    landing.restore(read_table(spark, data_dir, "landing_lines"), REQUESTS.name)
    cache = FeedCache(spark, files.join(run_dir, "cache"), landing)
    return cache.entries(REQUESTS.name, record_schema(REQUEST_CLEANER.kept))


def ingest_inferred_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cache every landed feed using schema inference and return the inferred fields."""
    lines_df = read_table(spark, data_dir, "landing_lines")
    return cache_with_inferred_schemas(lines_df, new_run_folder(spark, "inferred"))
