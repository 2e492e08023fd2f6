"""Create Spark sessions for local or cluster mode.

The library works with any existing session; these are the recommended settings.
"""

import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

COMMON_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Optimize skewed joins even if this introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Unlike the default INT96, this type has statistics that let filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Checkpoints are written with this serializer.
    "spark.serializer": "org.apache.spark.serializer.KryoSerializer",
    # Clean up unreferenced checkpoints so they do not accumulate in streaming jobs.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A report or streaming micro-batch generates more classes than the default cache holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # A single session needs no isolation; disabling it avoids network lookups during compilation.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.enabled": "false",
}

MODE_SETTINGS = {
    "local": {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "8",
    },
    # The master, the executors and spark.checkpoint.dir are configured through spark-submit.
    "cluster": {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "8192",
    },
}

_setting_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_setting_ref_counts_lock = threading.Lock()


def get_session_settings(
    mode: str, overrides: Mapping[str, str] | None = None
) -> dict[str, str]:
    """Return the settings for a ``local`` or ``cluster`` session, with ``overrides`` applied."""
    if mode not in MODE_SETTINGS:
        raise ValueError(
            f"Unknown mode {mode!r}; known modes: {', '.join(MODE_SETTINGS)}"
        )
    return {**COMMON_SETTINGS, **MODE_SETTINGS[mode], **(overrides or {})}


def get_or_create_session(
    mode: str = "local", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the active Spark session, creating one if needed."""
    builder = SparkSession.builder.appName("boroscope")
    return builder.config(map=get_session_settings(mode, overrides)).getOrCreate()


@contextmanager
def use_default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``defaults`` for settings that are not already set on the session.

    Settings are reference-counted across threads and unset when the last context using them exits.
    """
    with _setting_ref_counts_lock:
        applied_keys = [
            key
            for key in defaults
            if _setting_ref_counts[spark, key] or not spark.conf.get(key, None)
        ]
        for key in applied_keys:
            spark.conf.set(key, defaults[key])
            _setting_ref_counts[spark, key] += 1
    try:
        yield
    finally:
        with _setting_ref_counts_lock:
            for key in applied_keys:
                _setting_ref_counts[spark, key] -= 1
                if not _setting_ref_counts[spark, key]:
                    del _setting_ref_counts[spark, key]
                    spark.conf.unset(key)
