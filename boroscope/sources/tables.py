"""Read raw tables from a data directory, where table ``x`` is stored as ``x.parquet``."""

from collections.abc import Mapping
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from boroscope.functions.parsing import parse_timestamp
from boroscope.sources import files
from boroscope.sources.feeds import FEEDS
from boroscope.sources.landing import get_versioned_records
from boroscope.sources.store import Table

# Subdirectory of a job's working directory that holds the feed caches.
CACHE_FOLDER = "cache"


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path to a table's file or directory."""
    return files.join(data_dir, f"{table_name}.parquet")


def has_table(spark: SparkSession, data_dir: str, table_name: str) -> bool:
    """Return whether the table exists in ``data_dir``, ignoring feed caches."""
    return files.exists(spark, table_path(data_dir, table_name))


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table, falling back to its feed cache in ``data_dir`` or ``<data_dir>/cache``."""
    if has_table(spark, data_dir, table_name):
        return _normalise_published_at(
            spark.read.parquet(files.escape_glob(table_path(data_dir, table_name)))
        )
    feed_names = (feed.name for feed in FEEDS.values() if feed.table == table_name)
    for feed_name, cache_dir in product(
        feed_names, [data_dir, files.join(data_dir, CACHE_FOLDER)]
    ):
        cache = Table(spark, files.join(cache_dir, feed_name))
        if cache.current():
            return get_versioned_records(cache.read())
    raise FileNotFoundError(f"No table {table_name!r} in {data_dir}")


def stream_table(
    spark: SparkSession, data_dir: str, table_name: str, files_per_batch: int = 1_000
) -> DataFrame:
    """Read a table as a file stream, including files added later."""
    schema = spark.read.parquet(
        files.escape_glob(table_path(data_dir, table_name))
    ).schema
    # A plain path must be a directory, so use a glob to also support single-file tables.
    pattern = files.join(files.escape_glob(str(data_dir)), f"{{{table_name}.parquet}}")
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return _normalise_published_at(reader.parquet(pattern))


def _normalise_published_at(df: DataFrame) -> DataFrame:
    """Interpret ``published_at`` as UTC if it has no time zone, which some writers omit."""
    if ("published_at", "timestamp_ntz") not in df.dtypes:
        return df
    return df.withColumn(
        "published_at", parse_timestamp(col("published_at").cast("string"))
    )


def create_population_df(
    spark: SparkSession, populations: Mapping[str, int]
) -> DataFrame:
    """Create a ``borough``/``population`` DataFrame whose size is known to the optimizer."""
    columns = {
        "borough": pa.array(list(populations), pa.string()),
        "population": pa.array(list(populations.values()), pa.int64()),
    }
    return spark.createDataFrame(pa.table(columns))
