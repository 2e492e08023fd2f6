"""Read and write each feed's clean table."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from boroscope.collisions.cleaning import COLLISION_CLEANER
from boroscope.operators.cleaning import Cleaner
from boroscope.service_requests.cleaning import REQUEST_CLEANER
from boroscope.sources import files
from boroscope.sources.feeds import TRAFFIC, Feed
from boroscope.sources.store import Table
from boroscope.sources.tables import has_table, read_table
from boroscope.traffic.cleaning import TRAFFIC_CLEANER
from boroscope.traffic.readings import counter_readings
from boroscope.workspace import ObservedMetrics, new_run_folder

log = logging.getLogger(__name__)

CLEANERS: dict[str, Cleaner] = {
    cleaner.feed_name: cleaner
    for cleaner in (REQUEST_CLEANER, TRAFFIC_CLEANER, COLLISION_CLEANER)
}


@dataclass(frozen=True)
class CleaningResult:
    """A stored clean table and the row counts before and after cleaning."""

    rows: DataFrame
    raw_count: int
    clean_count: int


def clean_table_name(feed_name: str) -> str:
    """Return the name of a feed's stored clean table."""
    return f"clean_{feed_name}"


def read_clean(
    spark: SparkSession, data_dir: str, feed: Feed, *extra_cols: str
) -> DataFrame:
    """Read and lazily clean a feed, so that a query reads and parses only the columns it uses.

    If ``data_dir`` is a report's output folder and no raw ``extra_cols`` are requested, reuse the
    stored clean table to avoid parsing and the largest shuffle.
    """
    if not extra_cols and not has_table(spark, data_dir, feed.table):
        clean_table = Table(spark, files.join(data_dir, clean_table_name(feed.name)))
        if clean_table.current():
            return clean_table.read()
    return CLEANERS[feed.name].clean(
        read_table(spark, data_dir, feed.table), extra_cols
    )


def read_all_versions(
    spark: SparkSession, data_dir: str, feed: Feed, *extra_cols: str
) -> DataFrame:
    """Like ``read_clean``, but keep duplicates and earlier versions, which avoids a shuffle."""
    return CLEANERS[feed.name].versions(
        read_table(spark, data_dir, feed.table), extra_cols
    )


def read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the traffic table as one reading per counter and 15-minute interval."""
    return counter_readings(read_all_versions(spark, data_dir, TRAFFIC))


def write_clean_table(
    cleaner: Cleaner, raw_df: DataFrame, table: Table, label: str = ""
) -> CleaningResult:
    """Clean a raw batch, write it to ``table`` and collect its row counts in a single pass."""
    raw_metrics = ObservedMetrics(cleaner.conform(raw_df), count=count("*"))
    clean_metrics = ObservedMetrics(cleaner.clean(raw_metrics.rows), count=count("*"))
    clean_df = table.replace(clean_metrics.rows, label)
    result = CleaningResult(
        clean_df, raw_metrics.result()["count"], clean_metrics.result()["count"]
    )
    log.log(
        logging.INFO if result.clean_count else logging.WARNING,
        "%s: %d rows before cleaning, %d after",
        cleaner.feed_name,
        result.raw_count,
        result.clean_count,
    )
    return result


def run_cleaning(cleaner: Cleaner, raw_df: DataFrame) -> DataFrame:
    """Run ``write_clean_table`` on a new table in the shared folder and return the stored rows."""
    spark = raw_df.sparkSession
    table = Table(spark, new_run_folder(spark, clean_table_name(cleaner.feed_name)))
    return write_clean_table(cleaner, raw_df, table).rows
