"""Load feeds from a Parquet cache, parsing the landed JSON lines only on a cache miss."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, isnull
from pyspark.sql.types import StructType

from boroscope.operators.dedupe import VERSION_COLUMN
from boroscope.sources import files
from boroscope.sources.feeds import get_feed
from boroscope.sources.inference import INFERRED_LABEL, parse_with_inferred_schema
from boroscope.sources.landing import (
    CORRUPT_RECORD_COLUMN,
    LINE_NUMBER_COLUMN,
    LandingZone,
    with_line_numbers,
    parse_lines,
    get_versioned_records,
)
from boroscope.sources.store import Table
from boroscope.sources.tables import read_table, table_path
from boroscope.workspace import ObservedMetrics

log = logging.getLogger(__name__)


class FeedCache:
    """Parquet cache of raw feed records.

    Feeds delivered as Parquet tables in ``data_dir`` are read directly. All others are parsed
    from ``landing`` and cached in ``cache_dir``. An incomplete cache left by an interrupted run
    is never read; the next load rebuilds it.

    By default, the cache stores the fields in the feed's declared schema. With ``infer_schemas``
    it stores every field found in the data, at the cost of a second pass.
    """

    def __init__(
        self,
        spark: SparkSession,
        cache_dir: str,
        landing: LandingZone | None = None,
        data_dir: str | None = None,
        infer_schemas: bool = False,
    ):
        self.spark = spark
        self._cache_dir = cache_dir
        self._landing = landing
        self._data_dir = data_dir
        self._infer_schemas = infer_schemas

    def load(self, feed_name: str, schema: StructType | None = None) -> DataFrame:
        """Load a feed's records, including duplicates. ``schema`` overrides the declared schema."""
        if self.is_delivered(feed_name):
            return read_table(self.spark, self._data_dir, get_feed(feed_name).table)
        return get_versioned_records(self._cached(feed_name, schema))

    def entries(self, feed_name: str, schema: StructType | None = None) -> DataFrame:
        """Return all parsed lines of a feed, with malformed lines in ``corrupt_record``."""
        return self._cached(feed_name, schema).drop(LINE_NUMBER_COLUMN)

    def refresh(self, feed_name: str, schema: StructType | None = None) -> DataFrame:
        """Rebuild a feed's cache from its landing files and return the cached rows."""
        table = self.table(feed_name)
        schema = self._schema(feed_name, schema)
        if self._landing is None:
            raise FileNotFoundError(
                f"Feed {feed_name!r} has no complete cache or landing files"
            )
        lines = self._landing.lines(feed_name)
        if VERSION_COLUMN in (schema or get_feed(feed_name).schema).names:
            lines = with_line_numbers(lines)
        metrics = ObservedMetrics(
            parse_lines(lines, schema) if schema else parse_with_inferred_schema(lines),
            records=count_if(isnull(CORRUPT_RECORD_COLUMN)),
            corrupt=count(CORRUPT_RECORD_COLUMN),
        )
        cached_df = table.replace(metrics.rows, cache_label(schema))
        counts = metrics.result()
        log.info(
            "%s: cached %d records and %d corrupt lines",
            feed_name,
            counts["records"],
            counts["corrupt"],
        )
        return cached_df

    def fingerprint(self, feed_name: str) -> str:
        """Return a digest that changes whenever ``load`` would return different records."""
        if self.is_delivered(feed_name):
            return files.fingerprint(self.spark, self._delivered_path(feed_name))
        return files.digest(self.table(feed_name).current())

    def table(self, feed_name: str) -> Table:
        """Return the cache table for a feed."""
        return Table(self.spark, files.join(self._cache_dir, get_feed(feed_name).name))

    def is_delivered(self, feed_name: str) -> bool:
        """Return whether the feed is a Parquet table in ``data_dir``, which needs no cache."""
        return bool(self._data_dir) and files.exists(
            self.spark, self._delivered_path(feed_name)
        )

    def is_ready(self, feed_name: str) -> bool:
        """Return whether ``load`` can run without reading landing files."""
        label = cache_label(self._schema(feed_name, None))
        return self.is_delivered(feed_name) or self.table(feed_name).is_labelled(label)

    def _delivered_path(self, feed_name: str) -> str:
        return table_path(self._data_dir, get_feed(feed_name).table)

    def _schema(self, feed_name: str, override: StructType | None) -> StructType | None:
        return override or (None if self._infer_schemas else get_feed(feed_name).schema)

    def _cached(self, feed_name: str, schema: StructType | None) -> DataFrame:
        table = self.table(feed_name)
        if not table.is_labelled(cache_label(self._schema(feed_name, schema))):
            return self.refresh(feed_name, schema)
        log.info("%s: served from the cache in %s", feed_name, table.path)
        return table.read()


def cache_label(schema: StructType | None) -> str:
    """Return the cache label: a digest of ``schema``, or ``INFERRED_LABEL`` if there is none."""
    return files.digest(schema.json()) if schema else INFERRED_LABEL
