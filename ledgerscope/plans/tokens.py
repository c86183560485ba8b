"""Token payments, read out of the call data of contract calls."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerscope.operators.joins import maybe_broadcast
from ledgerscope.plans.ingest import dedupe_transactions

#: Call data of ``transfer(address,uint256)``: the function's selector, then two words of 64 digits.
_TRANSFER = r"\A0xa9059cbb[0-9a-fA-F]{128}"


def hex_amount(digits: Column) -> Column:
    """The number that 64 hexadecimal digits stand for, exactly; null beyond 38 decimal digits."""

    def half(start: int) -> Column:
        return F.conv(F.substring(digits, start, 16), 16, 10).cast("decimal(20,0)")

    number = F.try_add(F.try_multiply(half(33), F.lit(Decimal(2**64))), half(49))
    return F.when(F.substring(digits, 1, 32) == "0" * 32, number).cast("decimal(38,0)")


def token_transfers(tx: DataFrame, contracts: DataFrame, receipts: DataFrame) -> DataFrame:
    """Every token payment that didn't fail: token, sender, recipient and exact amount.

    A payment is a call of ``transfer`` on a listed ERC-20 contract. Without a receipt, or with one
    that has no status, it counts as done.
    """
    sent = dedupe_transactions(tx).where(F.col("block_timestamp").isNotNull() & F.col("input").rlike(_TRANSFER))
    tokens = contracts.where("is_erc20").select(F.col("address").alias("to_address"))
    failed = receipts.where("status = 0").select(F.col("transaction_hash").alias("hash"))
    done = sent.join(maybe_broadcast(tokens), "to_address", "left_semi").join(maybe_broadcast(failed), "hash", "left_anti")
    return done.select(
        "hash",
        "block_timestamp",
        F.col("to_address").alias("token"),
        F.col("from_address").alias("sender"),
        F.concat(F.lit("0x"), F.lower(F.substring("input", 35, 40))).alias("recipient"),
        hex_amount(F.substring("input", 75, 64)).alias("amount"),
    )
