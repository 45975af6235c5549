"""Folder checks through the session's Hadoop filesystem, so they work on any store
the cluster can write (HDFS, object stores, local disk).

Committed outputs are recognised by the ``_SUCCESS`` marker that Spark's file
committer writes last; a folder without it is an attempt that did not finish.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p))


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a finished Spark write."""
    return exists(spark, path.rstrip("/") + "/_SUCCESS")


def child_dirs(spark: SparkSession, path: str) -> list[str]:
    """The sub-folders of ``path`` (empty when it does not exist), sorted by name."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().toString()) for s in fs.listStatus(p) if s.isDirectory())


def committed_children(spark: SparkSession, path: str) -> list[str]:
    return [d for d in child_dirs(spark, path) if is_committed(spark, d)]


def is_dir(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())
