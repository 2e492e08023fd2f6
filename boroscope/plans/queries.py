"""Report jobs that run on the tables in a data folder."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count, isnotnull, lit, when

from boroscope.functions.labels import hour_label, month_label, weekday_label
from boroscope.operators.columns import union_by_name
from boroscope.plans.clean_tables import clean_table_name
from boroscope.plans.from_source import run_report_from_source
from boroscope.plans.reports import ReportSettings, run_city_report, run_feed_report
from boroscope.sources import files
from boroscope.sources.cache import FeedCache
from boroscope.sources.feeds import COLLISIONS, FEEDS, REQUESTS, TRAFFIC, Feed
from boroscope.sources.landing import LandingFolder
from boroscope.sources.paged import DownloadStore
from boroscope.sources.tables import CACHE_FOLDER, read_table
from boroscope.workspace import run_concurrently, new_run_folder

_LENIENT_SETTINGS = ReportSettings(allow_absent_fields=True)


def _run_and_union_results(
    spark: SparkSession, data_dir: str, feed: Feed, work_dir: str
) -> DataFrame:
    """Run a feed's report and union its result tables, with each table's name in ``result``."""
    output_dir = work_dir or new_run_folder(spark, f"{feed.name}_report")
    cache = FeedCache(spark, files.join(output_dir, CACHE_FOLDER), data_dir=data_dir)
    tables = run_feed_report(cache, feed.name, output_dir)
    del tables[clean_table_name(feed.name)]
    return union_by_name(
        table.rows.withColumn("result", lit(name)) for name, table in tables.items()
    )


def city_report_run(
    spark: SparkSession,
    data_dir: str,
    feeds: Iterable[str] = tuple(FEEDS),
    work_dir: str = "",
) -> DataFrame:
    """Load, clean and analyse the selected feeds, and return each stored table's row count."""
    output_dir = work_dir or new_run_folder(spark, "city_report")
    landing = LandingFolder(spark, files.join(data_dir, "landing"))
    cache = FeedCache(spark, files.join(output_dir, CACHE_FOLDER), landing, data_dir)
    return run_city_report(cache, output_dir, feeds)


def requests_report(
    spark: SparkSession, data_dir: str, work_dir: str = ""
) -> DataFrame:
    """Write the borough ranking, monthly trend, heatmap and top types, and return their union."""
    label = coalesce(
        "borough",
        "complaint_type",
        when(isnotnull("year"), month_label("year", "month")),
        concat(weekday_label(col("day_of_week")), lit(" "), hour_label("hour")),
    )
    complaints = coalesce("total_complaints", "count")
    return _run_and_union_results(spark, data_dir, REQUESTS, work_dir).select(
        "result", label.alias("label"), complaints.alias("complaints"), "rank"
    )


def traffic_report(spark: SparkSession, data_dir: str, work_dir: str = "") -> DataFrame:
    """Write the peak hours and the volume by borough and hour, and return their union."""
    return _run_and_union_results(spark, data_dir, TRAFFIC, work_dir).select(
        "result", "borough", "hour", "total_volume", "avg_volume"
    )


def collisions_report(
    spark: SparkSession, data_dir: str, work_dir: str = ""
) -> DataFrame:
    """Write the severity by borough, safety index and hotspot corridors, and return their union."""
    return _run_and_union_results(spark, data_dir, COLLISIONS, work_dir).select(
        "result",
        "borough",
        "on_street_name",
        coalesce("total_collisions", "collisions").alias("collisions"),
        "total_injured",
        "total_killed",
        "avg_injured_per_collision",
        "population",
        "collisions_per_100k",
    )


def cold_start_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full report from landed JSON Lines and aggregate its clean tables by borough.

    ``total`` is the volume for traffic, the number of injured for collisions, and null otherwise.
    """
    output_dir = new_run_folder(spark, "cold_start")
    landing = LandingFolder(spark, files.join(output_dir, "landing"))
    landing.restore(read_table(spark, data_dir, "landing_lines"), *FEEDS)
    cache = FeedCache(spark, files.join(output_dir, CACHE_FOLDER), landing)
    metric_cols = {TRAFFIC.name: col("volume"), COLLISIONS.name: col("persons_injured")}

    def summarise_feed(feed_name: str) -> DataFrame:
        clean_df = run_feed_report(cache, feed_name, output_dir, _LENIENT_SETTINGS)[
            clean_table_name(feed_name)
        ].rows
        return clean_df.groupBy(lit(feed_name).alias("feed"), "borough").agg(
            count("*").alias("clean_rows"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.sum(metric_cols.get(feed_name, lit(None).cast("int"))).alias("total"),
        )

    return union_by_name(run_concurrently(spark, summarise_feed, FEEDS))


def source_to_report_run(
    spark: SparkSession, data_dir: str, work_dir: str = ""
) -> DataFrame:
    """Download each uncached feed from the recorded pages, then run the full report."""
    output_dir = work_dir or new_run_folder(spark, "source_to_report")
    downloads = DownloadStore(
        spark, files.join(output_dir, "downloads"), allow_empty=True
    )
    cache = FeedCache(spark, files.join(output_dir, CACHE_FOLDER), downloads)

    def fetch(pending_df: DataFrame) -> None:
        downloads.advance(pending_df, read_table(spark, data_dir, "feed_pages"))

    pulls_df = read_table(spark, data_dir, "feed_pulls")
    return run_report_from_source(
        pulls_df, fetch, downloads, cache, output_dir, settings=_LENIENT_SETTINGS
    )
