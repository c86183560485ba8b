"""Schemas of the ledger tables, in export order.

The first fields of each table are exactly the positions of one comma-separated export line
(15 for transactions, 19 for blocks, 6 for contracts, 8 for scam reports); ``load_time`` is
added by the store and is not part of a line.
"""

from __future__ import annotations

from pyspark.sql import types as T

AMOUNT = T.DecimalType(38, 0)

TRANSACTIONS = T.StructType(
    [
        T.StructField("hash", T.StringType()),
        T.StructField("nonce", T.LongType()),
        T.StructField("block_hash", T.StringType()),
        T.StructField("block_number", T.LongType()),
        T.StructField("transaction_index", T.LongType()),
        T.StructField("from_address", T.StringType()),
        T.StructField("to_address", T.StringType()),
        T.StructField("value", AMOUNT),
        T.StructField("gas", T.LongType()),
        T.StructField("gas_price", AMOUNT),
        T.StructField("input", T.StringType()),
        T.StructField("block_timestamp", T.LongType()),
        T.StructField("max_fee_per_gas", T.LongType()),
        T.StructField("max_priority_fee_per_gas", T.LongType()),
        T.StructField("transaction_type", T.LongType()),
        T.StructField("load_time", T.TimestampType()),
    ]
)

BLOCKS = T.StructType(
    [
        T.StructField("number", T.LongType()),
        T.StructField("hash", T.StringType()),
        T.StructField("parent_hash", T.StringType()),
        T.StructField("nonce", T.StringType()),
        T.StructField("sha3_uncles", T.StringType()),
        T.StructField("logs_bloom", T.StringType()),
        T.StructField("transactions_root", T.StringType()),
        T.StructField("state_root", T.StringType()),
        T.StructField("receipts_root", T.StringType()),
        T.StructField("miner", T.StringType()),
        T.StructField("difficulty", AMOUNT),
        T.StructField("total_difficulty", AMOUNT),
        T.StructField("size", T.LongType()),
        T.StructField("extra_data", T.StringType()),
        T.StructField("gas_limit", T.LongType()),
        T.StructField("gas_used", T.LongType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("transaction_count", T.LongType()),
        T.StructField("base_fee_per_gas", T.LongType()),
        T.StructField("load_time", T.TimestampType()),
    ]
)

RECEIPTS = T.StructType(
    [
        T.StructField("transaction_hash", T.StringType()),
        T.StructField("block_number", T.LongType()),
        T.StructField("transaction_index", T.LongType()),
        T.StructField("gas_used", T.LongType()),
        T.StructField("status", T.LongType()),
        T.StructField("load_time", T.TimestampType()),
    ]
)

CONTRACTS = T.StructType(
    [
        T.StructField("address", T.StringType()),
        T.StructField("bytecode", T.StringType()),
        T.StructField("function_sighashes", T.ArrayType(T.StringType())),
        T.StructField("is_erc20", T.BooleanType()),
        T.StructField("is_erc721", T.BooleanType()),
        T.StructField("block_number", T.LongType()),
    ]
)

SCAMS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("coin", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("subcategory", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("status", T.StringType()),
    ]
)

EXPORT_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("arrived_at", T.TimestampType()),
    ]
)

# Table name in storage -> schema.
TABLES = {
    "chain_tx": TRANSACTIONS,
    "chain_receipts": RECEIPTS,
    "chain_blocks": BLOCKS,
    "chain_contracts": CONTRACTS,
    "scam_reports": SCAMS,
    "export_lines": EXPORT_LINES,
}

# Number of comma-separated fields in one export line of each source.
LINE_FIELDS = {"transactions": 15, "blocks": 19, "contracts": 6, "scams": 8}


def line_columns(schema: T.StructType, n_fields: int) -> list[T.StructField]:
    """The fields of ``schema`` that one export line carries, in line order."""
    return list(schema.fields[:n_fields])
