"""Checkpoint intermediate tables to shared storage so that a job survives executor loss."""

from itertools import count
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from boroscope.session import use_default_settings
from boroscope.sources import files
from boroscope.workspace import ObservedMetrics, new_run_folder

# Upstream shuffle files are not read again once a table is written, so free the disk space
# without waiting for the next garbage collection.
SHUFFLE_CLEANUP_CONFIG = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


class Scratch:
    """A new directory for one run's tables, deleted on exit when used as a context manager.

    Do not use a ``with`` block for tables that a returned DataFrame still reads.
    """

    def __init__(self, spark: SparkSession, job_name: str):
        self._spark = spark
        self._folder = new_run_folder(spark, job_name)
        self._numbers = count()

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_: object) -> None:
        files.remove_folder(self._spark, self._folder)

    def store(self, rows: DataFrame, **options: str) -> DataFrame:
        """Write ``rows`` to Parquet and read them back, enabling size statistics and column pruning."""
        path = files.join(self._folder, str(next(self._numbers)))
        with use_default_settings(self._spark, SHUFFLE_CLEANUP_CONFIG):
            rows.write.options(**options).parquet(path, compression="zstd")
        return self._spark.read.schema(rows.schema).parquet(files.escape_glob(path))

    def store_measured(
        self, rows: DataFrame, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Like ``store``, but also return aggregate metrics observed during the write."""
        observation = ObservedMetrics(rows, **metrics)
        return self.store(observation.rows), observation.result()
