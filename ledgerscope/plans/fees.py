"""What transactions cost, who earned it, and the wide table that such analyses share.

A transaction counts once, in the placement that :func:`dedupe_transactions` keeps. Its receipt says
which block held it in the end, how much gas it used and whether it succeeded; the fee is gas used
times gas price, exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscope.functions import month_label, utc_month
from ledgerscope.operators.joins import maybe_broadcast
from ledgerscope.operators.topk import rank_all
from ledgerscope.plans.ingest import DEDUPE_TRANSACTIONS_SQL, dedupe_transactions
from ledgerscope.session import checkpoint_dir


def transaction_outcomes(tx: DataFrame, receipts: DataFrame) -> DataFrame:
    """Valid transactions, one row per hash, with ``receipt`` (null without one) and ``fee``."""
    outcome = F.struct("block_number", "gas_used", "status")
    once = receipts.groupBy(F.col("transaction_hash").alias("hash")).agg(F.max(outcome).alias("receipt"))
    kept = dedupe_transactions(tx).where(F.col("block_timestamp").isNotNull())
    fee = F.col("receipt.gas_used").cast("decimal(20,0)") * F.col("gas_price")
    return kept.join(once, "hash", "left").withColumn("fee", fee.cast("decimal(38,0)"))


def block_miners(blocks: DataFrame) -> DataFrame:
    """The miner of each block number; repeated blocks count once."""
    return blocks.groupBy("number").agg(F.max("miner").alias("miner"))


def fee_report(tx: DataFrame, receipts: DataFrame) -> DataFrame:
    """Per month: fees paid, gas used of gas allowed, failed transactions and the fees they wasted.

    Months before receipts carried a status have no failure figures.
    """
    has_receipt, failed = F.col("receipt").isNotNull(), F.col("receipt.status") == 0
    nothing = F.lit(0).cast("decimal(38,0)")
    months = (
        transaction_outcomes(tx, receipts)
        .groupBy(utc_month("block_timestamp").alias("month_start"))
        .agg(
            F.count(F.lit(1)).alias("tx_count"),
            F.count("receipt").alias("receipt_count"),
            F.coalesce(F.sum("fee"), nothing).alias("total_fee"),
            F.sum(F.col("receipt.gas_used").cast("decimal(20,0)")).cast("double").alias("used"),
            F.sum(F.when(has_receipt, F.col("gas")).cast("decimal(20,0)")).cast("double").alias("allowed"),
            F.count("receipt.status").alias("known"),
            F.count_if(failed).alias("failed"),
            F.coalesce(F.sum(F.when(failed, F.col("fee"))), nothing).alias("wasted"),
        )
    )
    return months.select(
        month_label("month_start").alias("month"),
        "tx_count",
        "receipt_count",
        "total_fee",
        (F.col("used") / F.nullif("allowed", F.lit(0.0))).alias("gas_use"),
        F.when(F.col("known") > 0, F.col("failed")).alias("failed_count"),
        F.when(F.col("known") > 0, F.col("wasted")).alias("failed_fee"),
    )


def miner_fee_income(tx: DataFrame, receipts: DataFrame, blocks: DataFrame) -> DataFrame:
    """Miners ranked by the transaction fees they earned, with their share of all fees.

    Fees are summed per block before they meet the blocks, so a miner with a large share of the
    blocks is an ordinary aggregation key.
    """
    paid = transaction_outcomes(tx, receipts).where(F.col("receipt").isNotNull())
    per_block = paid.groupBy(F.col("receipt.block_number").alias("number")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("fee").alias("fee")
    )
    miners = (
        block_miners(blocks)
        .join(per_block, "number", "left")
        .groupBy("miner")
        .agg(
            F.count(F.lit(1)).alias("blocks"),
            F.coalesce(F.sum("n"), F.lit(0)).alias("tx_count"),
            F.coalesce(F.sum("fee"), F.lit(0)).cast("decimal(38,0)").alias("total_fee"),
        )
    )
    ranked = rank_all(miners, [F.desc("total_fee"), F.asc("miner")], "fee_rank")
    everything = ranked.agg(F.sum("total_fee").cast("double")).scalar()
    share = F.col("total_fee").cast("double") / F.nullif(everything, F.lit(0.0))
    return ranked.select("miner", "blocks", "tx_count", "total_fee", share.alias("fee_share"), "fee_rank")


def transaction_facts(
    tx: DataFrame, receipts: DataFrame, blocks: DataFrame, contracts: DataFrame, scams: DataFrame
) -> DataFrame:
    """One row per valid transaction with its miner, kind of receiver, outcome and fee.

    The listed receivers are stored before the join: joined to a stored table, a receiver that
    takes a large part of all transactions can be split over tasks.
    """
    checkpoint_dir(tx.sparkSession)
    listed = scams.select("address", F.lit(True).alias("is_scam")).unionByName(
        contracts.select("address", F.lit(False).alias("is_scam"))
    )
    listed = listed.where(F.col("address").isNotNull()).groupBy(F.col("address").alias("to_address"))
    listed = maybe_broadcast(listed.agg(F.max("is_scam").alias("is_scam")).checkpoint(eager=True))
    kind = (
        F.when(F.col("to_address").isNull(), "creation")
        .when(F.col("is_scam"), "scam")
        .when(~F.col("is_scam"), "contract")
        .otherwise("wallet")
    )
    placed = transaction_outcomes(tx, receipts).select(
        "hash",
        month_label(utc_month("block_timestamp")).alias("month"),
        F.coalesce("receipt.block_number", "block_number").alias("block_number"),
        "from_address",
        "to_address",
        "value",
        "receipt.gas_used",
        "receipt.status",
        "fee",
    )
    miners = block_miners(blocks).withColumnRenamed("number", "block_number")
    return placed.join(miners, "block_number", "left").join(listed, "to_address", "left").select(
        "hash", "month", "block_number", "miner", "from_address", "to_address",
        kind.alias("receiver_kind"), "value", "gas_used", "status", "fee",
    )


def write_by_month(facts: DataFrame, folder: str) -> DataFrame:
    """Store ``facts`` with a folder per ``month``, so that a job can read single months; returns it reread.

    The rebalance hint gives each month as many files as its size needs.
    """
    facts.hint("rebalance", "month").write.partitionBy("month").parquet(folder)
    return facts.sparkSession.read.schema(facts.schema).parquet(folder).select(*facts.columns)


# DuckDB statements of each result over the raw tables, used by the tests.

_OUTCOMES_SQL = f"""
tx AS (SELECT *, strftime(DATE '1970-01-01' + CAST(floor(block_timestamp / 86400) AS INTEGER), '%Y-%m') AS month
       FROM ({DEDUPE_TRANSACTIONS_SQL}) d WHERE block_timestamp IS NOT NULL),
r AS (SELECT DISTINCT transaction_hash, block_number AS final_block, gas_used, status FROM chain_receipts),
o AS (SELECT tx.*, r.*, CAST(gas_used AS HUGEINT) * CAST(gas_price AS HUGEINT) AS fee
      FROM tx LEFT JOIN r ON tx.hash = r.transaction_hash),
b AS (SELECT DISTINCT number, miner FROM chain_blocks)
"""

FEE_REPORT_SQL = f"""
WITH {_OUTCOMES_SQL}
SELECT month, count(*), count(transaction_hash), coalesce(sum(fee), 0),
       CAST(sum(gas_used) AS DOUBLE) / nullif(sum(gas) FILTER (WHERE transaction_hash IS NOT NULL), 0),
       CASE WHEN count(status) > 0 THEN count(*) FILTER (WHERE status = 0) END,
       CASE WHEN count(status) > 0 THEN coalesce(sum(fee) FILTER (WHERE status = 0), 0) END
FROM o GROUP BY month
"""

MINER_FEE_INCOME_SQL = f"""
WITH {_OUTCOMES_SQL},
m AS (SELECT miner, count(DISTINCT number) AS blocks, count(fee) AS tx_count, coalesce(sum(fee), 0) AS total_fee
      FROM b LEFT JOIN o ON o.final_block = b.number GROUP BY miner)
SELECT miner, blocks, tx_count, total_fee,
       CAST(total_fee AS DOUBLE) / nullif(CAST(sum(total_fee) OVER () AS DOUBLE), 0),
       row_number() OVER (ORDER BY total_fee DESC, miner)
FROM m
"""

TRANSACTION_FACTS_SQL = f"""
WITH {_OUTCOMES_SQL}
SELECT hash, month, coalesce(final_block, block_number), miner, from_address, to_address,
       CASE WHEN to_address IS NULL THEN 'creation'
            WHEN to_address IN (SELECT address FROM scam_reports) THEN 'scam'
            WHEN to_address IN (SELECT address FROM chain_contracts) THEN 'contract' ELSE 'wallet' END,
       value, gas_used, status, fee
FROM o LEFT JOIN b ON coalesce(o.final_block, o.block_number) = b.number
"""
