"""Versioned tables: atomic replacement without a table format.

A table root holds one folder per committed version, ``version-<UTC time>-<random>``. A version
becomes visible only when Spark's job commit has written its ``_SUCCESS`` marker, so readers
never see a half-written table; a failed write leaves an unmarked folder that readers ignore,
and a rerun writes a fresh version. Nothing is deleted: older versions stay for audit and
time travel until an operator expires them.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledgerscope.sinks import storage
from ledgerscope.sources.object_store import prepared

PREFIX = "version-"


def _new_version_name() -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"{PREFIX}{stamp}-{uuid.uuid4().hex[:8]}"


def committed_versions(spark: SparkSession, table_root: str) -> list[str]:
    """Committed version folders of a table, oldest first."""
    root = table_root.rstrip("/")
    return [
        name
        for name in storage.list_dirs(spark, root)
        if name.startswith(PREFIX) and storage.is_committed(spark, f"{root}/{name}")
    ]


def current_version(spark: SparkSession, table_root: str) -> str | None:
    versions = committed_versions(spark, table_root)
    return f"{table_root.rstrip('/')}/{versions[-1]}" if versions else None


def read_current(
    spark: SparkSession, table_root: str, schema: StructType, initial: str | None = None
) -> DataFrame:
    """The newest committed version; ``initial`` (a Parquet path) or an empty table before any."""
    path = current_version(spark, table_root) or initial
    if path is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def commit_version(df: DataFrame, table_root: str) -> str:
    """Write ``df`` as a new version of the table and return its folder."""
    path = f"{table_root.rstrip('/')}/{_new_version_name()}"
    df.write.mode("errorifexists").parquet(path)
    return path


def commit_together(tables: dict[str, DataFrame], root: str) -> str:
    """Write several tables as one new version, ``<root>/version-.../<table>``, and return its folder.

    The marker comes last, so readers see all of the new tables or none of them.
    """
    path = f"{root.rstrip('/')}/{_new_version_name()}"
    for name, rows in tables.items():
        rows.write.mode("errorifexists").parquet(prepared(rows.sparkSession, f"{path}/{name}"))
    storage.mark_committed(rows.sparkSession, path)
    return path


def write_partitioned_once(df: DataFrame, root: str, *partition_cols: str) -> None:
    """Write ``df`` partitioned by ``partition_cols``, replacing only the partitions it holds.

    Rewriting the same partition values (for example a batch id on rerun) replaces those
    partitions and leaves every other partition as it was.
    """
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(prepared(df.sparkSession, root))
    )
