"""Quality audits of all feeds in a data folder."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from boroscope.operators.cleaning import Cleaner
from boroscope.operators.columns import union_by_name
from boroscope.plans.clean_tables import CLEANERS, read_clean
from boroscope.quality import audits
from boroscope.quality.contradictions import (
    audit_duplicate_traffic,
    count_inconsistent_requests,
)
from boroscope.quality.downloads import summarise_response_outcomes
from boroscope.quality.locations import audit_postal_codes
from boroscope.sources import files
from boroscope.sources.feeds import COLLISIONS, FEEDS, REQUESTS, TRAFFIC, Feed
from boroscope.sources.store import Table
from boroscope.sources.tables import read_table
from boroscope.workspace import run_concurrently, new_run_folder


def _audit_feeds(
    spark: SparkSession, data_dir: str, audit: Callable[[Cleaner, DataFrame], DataFrame]
) -> DataFrame:
    def audit_feed(feed: Feed) -> DataFrame:
        return audit(CLEANERS[feed.name], read_table(spark, data_dir, feed.table))

    return union_by_name(run_concurrently(spark, audit_feed, FEEDS.values()))


def feed_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each feed's raw row count with its rejected, duplicate and clean rows."""
    return _audit_feeds(spark, data_dir, audits.reconcile_row_counts)


def field_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null, parseable and unparseable values of each typed field."""
    return _audit_feeds(spark, data_dir, audits.profile_typed_fields)


def borough_spelling_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each feed normalises borough spellings, and which have no population match."""
    spellings_df = _audit_feeds(spark, data_dir, audits.audit_borough_spellings)
    population_df = read_table(spark, data_dir, "borough_population")
    return audits.with_population_match(spellings_df, population_df)


def postal_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the requests and collisions in each postal area by whether they report its code."""
    tables = {
        feed.name: read_clean(spark, data_dir, feed) for feed in (REQUESTS, COLLISIONS)
    }
    return audit_postal_codes(tables, read_table(spark, data_dir, "zip_areas"))


def request_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the requests with inconsistent status and dates per agency."""
    return count_inconsistent_requests(
        read_clean(spark, data_dir, REQUESTS, "published_at")
    )


def traffic_correction_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the traffic volume double-counted due to resent readings, per borough and year."""
    return audit_duplicate_traffic(read_clean(spark, data_dir, TRAFFIC))


def source_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each feed's response errors, pages recovered by retries and pages that changed."""
    return summarise_response_outcomes(
        read_table(spark, data_dir, "feed_pulls"),
        read_table(spark, data_dir, "feed_pages"),
    )


def quarantine_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write full rejected rows to a quarantine table per feed; return their keys and reasons."""
    output_dir = new_run_folder(spark, "quarantine")

    def quarantine_feed(cleaner: Cleaner, raw: DataFrame) -> DataFrame:
        table = Table(spark, files.join(output_dir, cleaner.feed_name))
        quarantined_df = table.replace(audits.rejected_rows(cleaner, raw))
        record_key = col(FEEDS[cleaner.feed_name].key).alias("record_key")
        return quarantined_df.select("feed", record_key, "rejection.*")

    return _audit_feeds(spark, data_dir, quarantine_feed)
