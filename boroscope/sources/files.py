"""Path utilities for any Hadoop-compatible file system."""

import hashlib
import re

from pyspark.sql import SparkSession


def join(folder: str, *parts: str) -> str:
    """Join path components onto a folder path or URI."""
    return "/".join([str(folder).rstrip("/"), *parts])


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so the path is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def digest(*parts: object) -> str:
    """Return a short, filename-safe hash of ``parts``."""
    return hashlib.sha256(repr(parts).encode()).hexdigest()[:16]


def _resolve_hadoop_path(spark: SparkSession, path: str):
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the file and folder paths that match a glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or []
    ]


def list_completed_folders(
    spark: SparkSession, parent: str, prefix: str = ""
) -> list[str]:
    """List folder names in ``parent`` that start with ``prefix`` and have a ``_SUCCESS`` marker."""
    markers = glob_paths(spark, join(escape_glob(parent), f"{prefix}*", "_SUCCESS"))
    return [marker.split("/")[-2] for marker in markers]


def remove_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a folder. Intended for folders the caller has just created."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.delete(hadoop_path, True)


def fingerprint(spark: SparkSession, path: str) -> str:
    """Return a digest that changes when the data at ``path`` is overwritten or appended to."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    summary = file_system.getContentSummary(hadoop_path)
    modified_at = file_system.getFileStatus(hadoop_path).getModificationTime()
    return digest(path, summary.getFileCount(), summary.getLength(), modified_at)
