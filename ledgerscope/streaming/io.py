"""Stream sources over landing folders and the per-epoch upsert sink."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ledgerscope import schemas
from ledgerscope.operators.merge import first_per_key
from ledgerscope.sinks import storage

EPOCH = "_epoch"


def landing_stream(
    spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stream of the Parquet files landing in ``path``, oldest first."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def transaction_stream(spark, path, max_files_per_trigger=None) -> DataFrame:
    return landing_stream(spark, path, schemas.TRANSACTIONS, max_files_per_trigger)


def block_stream(spark, path, max_files_per_trigger=None) -> DataFrame:
    return landing_stream(spark, path, schemas.BLOCKS, max_files_per_trigger)


def line_stream(spark, path, max_files_per_trigger=None) -> DataFrame:
    return landing_stream(spark, path, schemas.EXPORT_LINES, max_files_per_trigger)


def write_epoch(df: DataFrame, path: str, epoch_id: int) -> None:
    """Write one micro-batch's rows as partition ``_epoch=<epoch_id>`` (replays overwrite it)."""
    (
        df.withColumn(EPOCH, F.lit(epoch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(EPOCH)
        .parquet(path)
    )


def upsert_sink(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function storing each batch's updated rows under their epoch."""

    def sink(batch: DataFrame, epoch_id: int) -> None:
        write_epoch(batch, path, epoch_id)

    return sink


def start_update_query(
    updates: DataFrame, out_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Run a streaming aggregate in update mode into an upsert sink."""
    writer = (
        updates.writeStream.outputMode("update")
        .foreachBatch(upsert_sink(out_path))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def latest_rows(spark: SparkSession, path: str, keys: Sequence[str], schema: StructType) -> DataFrame:
    """The newest stored row per key of an upsert sink (empty before the first batch)."""
    if not storage.exists(spark, path):
        return spark.createDataFrame([], schema)
    stored = spark.read.parquet(path)
    newest = first_per_key(stored, keys, [-F.col(EPOCH)])
    return newest.select(*schema.fieldNames())


def appended_rows(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Every row of an epoch-partitioned append table (empty before the first batch)."""
    if not storage.exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path).select(*schema.fieldNames())
