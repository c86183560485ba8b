"""Checks of the ledger tables against each other, keeping the rows that break a rule.

Rules about transactions need only their hash and block, so they are checked on distinct narrow keys.
The whole rows are read once more for the keys that failed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerscope.operators.joins import maybe_broadcast
from ledgerscope.session import checkpoint_dir

#: What breaks each rule, by table.
RULES = {
    "chain_tx": {
        "tx_time": "a transaction without a block time",
        "tx_block": "no known block has the transaction's block number and hash",
        "tx_moved": "the same transaction also stands in another block",
        "tx_receipt": "no receipt has the transaction's hash",
    },
    "chain_receipts": {"receipt_tx": "no transaction has the receipt's hash"},
    "chain_blocks": {"block_size": "a block without a size"},
    "chain_contracts": {"contract_block": "the block that created the contract is not known"},
    "scam_reports": {"scam_address": "not 0x and 40 digits 0-9 or a-f in lower case"},
}

_ADDRESS = r"\A0x[0-9a-f]{40}\z"
_PLACE = ["hash", "block_number", "block_hash"]


def _with_rule(rows: DataFrame, rule: str) -> DataFrame:
    return rows.withColumn("rule", F.lit(rule))


def broken_transactions(tx: DataFrame, blocks: DataFrame, receipts: DataFrame) -> DataFrame:
    """Transactions with the name of each rule they break, one row per rule."""
    places = tx.select(*_PLACE).distinct()
    known = blocks.select(F.col("number").alias("block_number"), F.col("hash").alias("block_hash"), F.lit(True).alias("has_block"))
    received = receipts.select(F.col("transaction_hash").alias("hash"), F.lit(True).alias("has_receipt"))
    moved = places.groupBy("hash").agg((F.min("block_number") != F.max("block_number")).alias("moved"))
    seen = places.join(known.distinct(), ["block_number", "block_hash"], "left").join(received.distinct(), "hash", "left")
    seen = seen.join(moved, "hash", "left")

    def when(broken: Column, rule: str) -> Column:
        return F.when(broken, F.lit(rule))

    rules = F.array_compact(
        F.array(
            when(F.col("has_block").isNull(), "tx_block"),
            when(F.col("moved"), "tx_moved"),
            when(F.col("has_receipt").isNull(), "tx_receipt"),
        )
    )
    faults = seen.select(*[F.col(c).alias(f"bad_{c}") for c in _PLACE], rules.alias("rules")).where(F.size("rules") > 0)
    faults = maybe_broadcast(faults.checkpoint())
    same = [F.col(c).eqNullSafe(F.col(f"bad_{c}")) for c in _PLACE]
    rows = tx.join(faults, same).select(*tx.columns, F.explode("rules").alias("rule"))
    return rows.unionByName(_with_rule(tx.where(F.col("block_timestamp").isNull()), "tx_time"))


def broken_rows(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """For each table, its rows that break a rule, with the rule's name in ``rule``."""
    tx, blocks = tables["chain_tx"], tables["chain_blocks"]
    hashes = tx.select(F.col("hash").alias("transaction_hash")).distinct()
    numbers = blocks.select(F.col("number").alias("block_number")).distinct()
    well_formed = F.coalesce(F.col("address").rlike(_ADDRESS), F.lit(False))
    return {
        "chain_tx": broken_transactions(tx, blocks, tables["chain_receipts"]),
        "chain_receipts": _with_rule(tables["chain_receipts"].join(hashes, "transaction_hash", "left_anti"), "receipt_tx"),
        "chain_blocks": _with_rule(blocks.where(F.col("size").isNull()), "block_size"),
        "chain_contracts": _with_rule(tables["chain_contracts"].join(numbers, "block_number", "left_anti"), "contract_block"),
        "scam_reports": _with_rule(tables["scam_reports"].where(~well_formed), "scam_address"),
    }


def ledger_audit(tables: dict[str, DataFrame], folder: str) -> DataFrame:
    """Rows checked and rows broken for every rule, and the broken rows for review.

    They are written to ``<folder>/<table>/rule=<rule>`` with all their columns. Repeated rows count
    each time. A rule that nothing breaks is reported too.
    """
    spark = tables["chain_tx"].sparkSession
    checkpoint_dir(spark)
    report = None
    for name, rows in broken_rows(tables).items():
        rows.write.mode("errorifexists").partitionBy("rule").parquet(f"{folder}/{name}")
        stored = spark.read.schema(rows.schema).parquet(f"{folder}/{name}")
        broken = stored.groupBy("rule").agg(F.count(F.lit(1)).alias("broken"))
        checked = tables[name].agg(F.count(F.lit(1)).alias("checked"))
        checked = checked.withColumn("rule", F.explode(F.array(*map(F.lit, RULES[name]))))
        part = checked.join(broken, "rule", "left").select("rule", "checked", F.coalesce("broken", F.lit(0)).alias("broken"))
        report = part if report is None else report.unionByName(part)
    return report


# DuckDB statement of the result over the raw tables, used by the tests.

LEDGER_AUDIT_SQL = """
SELECT unnest(['tx_time', 'tx_block', 'tx_moved', 'tx_receipt']) AS rule, count(*) AS checked, unnest([
  count(*) FILTER (block_timestamp IS NULL),
  count(*) FILTER (NOT EXISTS (SELECT 1 FROM chain_blocks b WHERE b.number = t.block_number AND b.hash = t.block_hash)),
  count(*) FILTER (EXISTS (SELECT 1 FROM chain_tx o WHERE o.hash = t.hash AND o.block_number <> t.block_number)),
  count(*) FILTER (NOT EXISTS (SELECT 1 FROM chain_receipts r WHERE r.transaction_hash = t.hash))]) AS broken
FROM chain_tx t
UNION ALL SELECT 'receipt_tx', count(*), count(*) FILTER (NOT EXISTS (SELECT 1 FROM chain_tx t WHERE t.hash = r.transaction_hash))
FROM chain_receipts r
UNION ALL SELECT 'block_size', count(*), count(*) FILTER (size IS NULL) FROM chain_blocks
UNION ALL SELECT 'contract_block', count(*), count(*) FILTER (NOT EXISTS (SELECT 1 FROM chain_blocks b WHERE b.number = c.block_number))
FROM chain_contracts c
UNION ALL SELECT 'scam_address', count(*), count(*) FILTER (NOT coalesce(regexp_full_match(address, '0x[0-9a-f]{40}'), false))
FROM scam_reports
"""
