"""Session settings the jobs rely on: the shared checkpoint folder and the results root.

Iterative jobs cut their lineage with ``DataFrame.checkpoint()``, which writes to the folder the
cluster names in ``spark.checkpoint.dir`` (a shared, fault-tolerant location such as HDFS or an
object store). Report jobs write under ``ledgerscope.output.root`` when set, else under
``<checkpoint dir>/ledgerscope-results``.

Only a ``local[...]`` session without a checkpoint folder gets one made for it (in the local
temporary directory, which is the only machine of such a session); on a cluster an unset folder
is an error, never a silent machine-local fallback.
"""

from __future__ import annotations

import math
import tempfile

from pyspark.sql import SparkSession

OUTPUT_ROOT_KEY = "ledgerscope.output.root"
RUN_ID_KEY = "ledgerscope.run.id"
INPUT_FORMAT_KEY = "ledgerscope.input.format"


def build_session(app_name: str = "ledgerscope", master: str | None = None) -> SparkSession:
    """A session with adaptive execution on, UTC session time and the UI off."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set on the SparkContext so ``checkpoint()`` works."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerscope-checkpoints-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a shared folder (HDFS or object store)"
    )


def output_root(spark: SparkSession) -> str:
    """Where report jobs write their per-run folders."""
    configured = spark.conf.get(OUTPUT_ROOT_KEY, None)
    if configured:
        return configured
    return f"{checkpoint_dir(spark).rstrip('/')}/ledgerscope-results"


def run_id(spark: SparkSession) -> str | None:
    """The run id that report jobs write under, if the session names one; else each takes a new one."""
    return spark.conf.get(RUN_ID_KEY, None)


def size_shuffle_partitions(
    spark: SparkSession,
    root: str,
    bytes_per_partition: int = 128 * 1024 * 1024,
    minimum: int = 8,
    maximum: int = 200_000,
) -> int:
    """Set ``spark.sql.shuffle.partitions`` from the bytes stored under the tables root.

    Compressed columnar bytes understate shuffled bytes, so the default target per partition is
    conservative; adaptive execution then coalesces small partitions and splits skewed ones.
    Scan tasks are capped at 256 MB and the adaptive target partition size at 256 MB, sizes an
    executor sorts and aggregates without heavy spilling. Returns the partition count set.
    """
    from ledgerscope.sinks.storage import total_bytes

    stored = total_bytes(spark, root)
    parts = max(minimum, min(maximum, math.ceil(stored / bytes_per_partition)))
    spark.conf.set("spark.sql.shuffle.partitions", str(parts))
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(256 * 1024 * 1024))
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", str(256 * 1024 * 1024))
    return parts
