"""Shared storage for intermediate data, and helpers for jobs that run multiple Spark actions."""

import sys
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar

from py4j.protocol import Py4JJavaError
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 8

Item = TypeVar("Item")
Result = TypeVar("Result")

_folder_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    with _folder_lock:
        if sc.getCheckpointDir() is None:
            if not configured_dir and not sc.master.startswith("local"):
                raise RuntimeError(
                    f"Set {CHECKPOINT_SETTING} to a folder on shared storage"
                )
            sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="boroscope-"))
    return configured_dir or sc.getCheckpointDir()


def new_run_folder(spark: SparkSession, job_name: str) -> str:
    """Return a unique path on shared storage for a job with no explicit output directory."""
    return f"{get_shared_folder(spark).rstrip('/')}/{job_name}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so that it survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


class ObservedMetrics:
    """Aggregate metrics collected during an action on ``rows``, without an extra scan."""

    def __init__(self, rows: DataFrame, **metrics: Column):
        self._unobserved = rows
        self._measures = [metric.alias(name) for name, metric in metrics.items()]
        self._observation = Observation()
        self.rows = rows.observe(self._observation, *self._measures)

    def result(self) -> dict[str, Any]:
        """Return the metrics by name, blocking until an action has run on ``rows``."""
        try:
            observed = self._observation.get
        except Py4JJavaError:
            observed = {}
        # Recompute if missing: AQE discards a stage's metrics when all downstream output is empty.
        return observed or self._unobserved.agg(*self._measures).first().asDict()


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame and return it with the requested aggregate metrics."""
    observed = ObservedMetrics(rows, **metrics)
    return materialize(observed.rows), observed.result()


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark job per item concurrently, so that stragglers do not leave executors idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]


def pickle_module_by_value(module_name: str) -> None:
    """Serialize a module's functions with the tasks, so that executors need not import it."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
