"""Small file-system queries (existence, listing) through the Hadoop FileSystem of the session.

Works for every URI scheme Spark can read (local, HDFS, S3A), so writers can check for an
existing ``_SUCCESS`` marker before deciding to write.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from ledgerscope.sources.object_store import prepared


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(prepared(spark, path))
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _path(spark, path)
    return bool(fs.exists(p))


def is_committed(spark: SparkSession, folder: str) -> bool:
    """True when a Spark write into ``folder`` finished (its ``_SUCCESS`` marker exists)."""
    return exists(spark, f"{folder.rstrip('/')}/_SUCCESS")


def mark_committed(spark: SparkSession, folder: str) -> None:
    """Put the ``_SUCCESS`` marker into a folder that holds several finished writes."""
    p, fs = _path(spark, f"{folder.rstrip('/')}/_SUCCESS")
    fs.create(p).close()


def list_dirs(spark: SparkSession, folder: str) -> list[str]:
    """Names of the sub-folders of ``folder`` (empty when it does not exist)."""
    p, fs = _path(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def total_bytes(spark: SparkSession, path: str) -> int:
    """Bytes stored under ``path`` (a file or folder), from file-system metadata only."""
    p, fs = _path(spark, path)
    if not fs.exists(p):
        return 0
    return int(fs.getContentSummary(p).getLength())
