"""The streaming jobs: define, start, and read back their results.

Every ``start_*`` function returns the running ``StreamingQuery``; with ``available_now=True``
it consumes what has landed so far in as many micro-batches as the source limits allow and then
stops, which is how a scheduled incremental job runs. Starting it again with the same checkpoint
continues from the saved progress.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerscope.functions import amount_to_double, month_label
from ledgerscope.operators.graph import checkpoint_placed, placement
from ledgerscope.operators.joins import maybe_broadcast
from ledgerscope.operators.validity import valid_blocks, valid_transactions
from ledgerscope.sources import lines as L
from ledgerscope.streaming import io

MONTHLY_ACTIVITY = T.StructType(
    [
        T.StructField("month_start", T.DateType()),
        T.StructField("tx_count", T.LongType()),
        T.StructField("total_value", T.DecimalType(38, 0)),
    ]
)
CONTRACT_GAS = T.StructType(
    [
        T.StructField("month_start", T.DateType()),
        T.StructField("total_gas", T.LongType()),
        T.StructField("tx_count", T.LongType()),
    ]
)
MINER_TOTALS = T.StructType(
    [
        T.StructField("miner", T.StringType()),
        T.StructField("total_size", T.LongType()),
        T.StructField("block_count", T.LongType()),
    ]
)
ALERTS = T.StructType(
    [
        T.StructField("hash", T.StringType()),
        T.StructField("block_timestamp", T.LongType()),
        T.StructField("to_address", T.StringType()),
        T.StructField("value", T.DecimalType(38, 0)),
        T.StructField("scam_id", T.LongType()),
        T.StructField("category", T.StringType()),
    ]
)


# Monthly activity --------------------------------------------------------------------------

def monthly_activity_updates(tx_stream: DataFrame) -> DataFrame:
    """Running count and exact value sum of valid transactions per UTC month."""
    return valid_transactions(tx_stream).groupBy("month_start").agg(
        F.count(F.lit(1)).alias("tx_count"), F.sum("value").alias("total_value")
    )


def start_monthly_activity(
    spark: SparkSession, source: str, out: str, checkpoint: str,
    max_files_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    stream = io.transaction_stream(spark, source, max_files_per_trigger)
    return io.start_update_query(monthly_activity_updates(stream), out, checkpoint, available_now)


def read_monthly_activity(spark: SparkSession, out: str) -> DataFrame:
    """Current monthly count and mean value from the job's output."""
    m = io.latest_rows(spark, out, ["month_start"], MONTHLY_ACTIVITY)
    return m.select(
        month_label("month_start").alias("month"),
        "tx_count",
        (amount_to_double("total_value") / F.col("tx_count")).alias("avg_value"),
    )


# Contract gas ------------------------------------------------------------------------------
#
# Each micro-batch is handled as an ordinary batch query (``foreachBatch``): its transactions are
# reduced to (receiver, month) partials before meeting the contract table, so adaptive execution
# and partial aggregation protect the join from hot receivers, and the batch's per-month delta is
# written as its own epoch partition. The current totals are the sum of all deltas, so a
# replayed batch (same epoch) rewrites its partition instead of adding twice.

def contract_rows(contracts: DataFrame) -> DataFrame:
    """The contract addresses to join, stored once in partitions by address.

    Each batch brings its few partials to them. A broadcast would send all addresses through the
    driver again for every batch.
    """
    rows = contracts.select(F.col("address").alias("_c")).where(F.col("_c").isNotNull())
    return checkpoint_placed(rows, placement(rows.sparkSession, rows.count()), "_c")


def contract_gas_delta(batch: DataFrame, rows: DataFrame) -> DataFrame:
    """Gas total and pair count per month of one batch of transactions."""
    partial = valid_transactions(batch).groupBy("to_address", "month_start").agg(
        F.sum("gas").alias("gas"), F.count(F.lit(1)).alias("n")
    )
    pairs = partial.join(rows.hint("merge"), F.col("to_address") == F.col("_c"))
    return pairs.groupBy("month_start").agg(
        F.sum("gas").alias("total_gas"), F.sum("n").alias("tx_count")
    )


def start_contract_gas(
    spark: SparkSession, source: str, contracts: DataFrame, out: str, checkpoint: str,
    max_files_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    stream = io.transaction_stream(spark, source, max_files_per_trigger)
    rows = contract_rows(contracts)

    def sink(batch: DataFrame, epoch_id: int) -> None:
        io.write_epoch(contract_gas_delta(batch, rows), out, epoch_id)

    writer = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_contract_gas(spark: SparkSession, out: str) -> DataFrame:
    deltas = io.appended_rows(spark, out, CONTRACT_GAS)
    m = deltas.groupBy("month_start").agg(
        F.sum("total_gas").alias("total_gas"), F.sum("tx_count").alias("tx_count")
    )
    return m.select(
        month_label("month_start").alias("month"),
        "total_gas",
        "tx_count",
        (F.col("total_gas") / F.col("tx_count")).alias("avg_gas"),
    )


# Miner totals ------------------------------------------------------------------------------

def miner_total_updates(block_stream: DataFrame) -> DataFrame:
    """Running size total and valid block count per miner."""
    return valid_blocks(block_stream).groupBy("miner").agg(
        F.sum("size").alias("total_size"), F.count(F.lit(1)).alias("block_count")
    )


def start_miner_totals(
    spark: SparkSession, source: str, out: str, checkpoint: str,
    max_files_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    stream = io.block_stream(spark, source, max_files_per_trigger)
    return io.start_update_query(miner_total_updates(stream), out, checkpoint, available_now)


def read_miner_totals(spark: SparkSession, out: str) -> DataFrame:
    return io.latest_rows(spark, out, ["miner"], MINER_TOTALS)


# Scam alerts -------------------------------------------------------------------------------

def report_rows(scams: DataFrame) -> DataFrame:
    """The scam report rows to join, broadcast only under the row bound."""
    return maybe_broadcast(
        scams.select(F.col("address").alias("_a"), F.col("id").alias("scam_id"), "category").where(
            F.col("_a").isNotNull()
        )
    )


def scam_alerts(transactions: DataFrame, reports: DataFrame) -> DataFrame:
    """One alert per (valid transaction, matching scam report row) of a batch."""
    hits = valid_transactions(transactions).join(reports, F.col("to_address") == F.col("_a"))
    return hits.select(*ALERTS.fieldNames())


def start_scam_alerts(
    spark: SparkSession, source: str, scams: DataFrame, out: str, checkpoint: str,
    max_files_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Append the alerts of each micro-batch to ``out`` exactly once (one partition per epoch)."""
    stream = io.transaction_stream(spark, source, max_files_per_trigger)
    reports = report_rows(scams)

    def sink(batch: DataFrame, epoch_id: int) -> None:
        io.write_epoch(scam_alerts(batch, reports), out, epoch_id)

    writer = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_scam_alerts(spark: SparkSession, out: str) -> DataFrame:
    return io.appended_rows(spark, out, ALERTS)


# Wallet sessions ----------------------------------------------------------------------------
#
# Transactions of one wallet within one stretch of ``PAUSE`` seconds always belong to one session, so
# a micro-batch keeps only their first and last time, count and value. Such rows from any number of
# batches add up, in any order. Sessions are put together on reading, so a late row can still
# extend a session or join two, and no state grows with time.

PAUSE = 86_400
STRETCHES = T.StructType(
    [
        T.StructField("from_address", T.StringType()),
        T.StructField("stretch", T.LongType()),
        T.StructField("session_start", T.LongType()),
        T.StructField("session_end", T.LongType()),
        T.StructField("tx_count", T.LongType()),
        T.StructField("total_value", T.DecimalType(38, 0)),
    ]
)


def _joined_stretches(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy("from_address", *keys).agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("tx_count").alias("tx_count"),
        F.sum("total_value").alias("total_value"),
    )


def wallet_stretches(transactions: DataFrame) -> DataFrame:
    """Valid transactions of a batch, added up per wallet and stretch of time."""
    rows = valid_transactions(transactions).select(
        "from_address",
        F.floor(F.col("block_timestamp") / PAUSE).alias("stretch"),
        F.col("block_timestamp").alias("session_start"),
        F.col("block_timestamp").alias("session_end"),
        F.lit(1).cast("long").alias("tx_count"),
        F.col("value").alias("total_value"),
    )
    return _joined_stretches(rows, "stretch")


def start_wallet_sessions(
    spark: SparkSession, source: str, out: str, checkpoint: str,
    max_files_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    stream = io.transaction_stream(spark, source, max_files_per_trigger)

    def sink(batch: DataFrame, epoch_id: int) -> None:
        io.write_epoch(wallet_stretches(batch), out, epoch_id)

    writer = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_wallet_sessions(spark: SparkSession, out: str) -> DataFrame:
    """All sessions so far: a pause of more than ``PAUSE`` seconds ends one."""
    stretches = _joined_stretches(io.appended_rows(spark, out, STRETCHES), "stretch")
    in_order = Window.partitionBy("from_address").orderBy("stretch")
    pause = F.col("session_start") - F.lag("session_end").over(in_order)
    numbered = stretches.withColumn("begins", F.when(pause <= PAUSE, 0).otherwise(1))
    numbered = numbered.withColumn("session", F.sum("begins").over(in_order))
    return _joined_stretches(numbered, "session").drop("session")


# Line ingest -------------------------------------------------------------------------------

def _ingest_batch(typed_out: str, quarantine_out: str):
    def sink(batch: DataFrame, epoch_id: int) -> None:
        lines = batch.where(F.col("source") == "transactions").persist()
        io.write_epoch(L.parse_transaction_lines(lines), typed_out, epoch_id)
        io.write_epoch(L.quarantine_bad_lines(lines), quarantine_out, epoch_id)
        lines.unpersist()

    return sink


def start_line_ingest(
    spark: SparkSession, source: str, typed_out: str, quarantine_out: str, checkpoint: str,
    max_files_per_trigger: int | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Parse arriving transaction export lines into a typed table and a quarantine table."""
    stream = io.line_stream(spark, source, max_files_per_trigger)
    writer = (
        stream.writeStream.foreachBatch(_ingest_batch(typed_out, quarantine_out))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_ingested_transactions(spark: SparkSession, typed_out: str) -> DataFrame:
    schema = L.parse_transaction_lines(
        spark.createDataFrame([], "line_id long, source string, batch_id long, line_no long, line string, arrived_at timestamp")
    ).schema
    return io.appended_rows(spark, typed_out, schema)


def read_ingest_quarantine(spark: SparkSession, quarantine_out: str) -> DataFrame:
    schema = T.StructType(
        [
            T.StructField("line_id", T.LongType()),
            T.StructField("source", T.StringType()),
            T.StructField("batch_id", T.LongType()),
            T.StructField("line_no", T.LongType()),
            T.StructField("reason", T.StringType()),
            T.StructField("line", T.StringType()),
        ]
    )
    return io.appended_rows(spark, quarantine_out, schema)
