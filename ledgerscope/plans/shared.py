"""One scan of the transactions for many results.

Most transaction analyses only need, per receiver and UTC month, the number of valid rows and
the exact sums of value, gas and gas price. :func:`receiver_month_totals` reduces the table to
that (with map-side partial aggregation, so hot receivers collapse inside each task), and the
functions below derive the core results from it: monthly series by summing over receivers,
contract and scam results by joining it to the dimension (one row per receiver-month, so the
join is free of skew). A job writing several results checkpoints the partial table once and
reads the large transaction table a single time.

Each function returns exactly what the single-purpose analysis of the same name returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscope.functions import amount_to_double, month_label
from ledgerscope.operators.joins import maybe_broadcast
from ledgerscope.operators.topk import top_k
from ledgerscope.operators.validity import valid_transactions

SCAM_SCALE = 1e20


def receiver_month_totals(tx: DataFrame) -> DataFrame:
    """(to_address, month_start, n, value, gas, gas_price) over valid rows; null receivers kept."""
    return valid_transactions(tx).groupBy("to_address", "month_start").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("value").alias("value"),
        F.sum("gas").alias("gas"),
        F.sum("gas_price").alias("gas_price"),
    )


def _monthly(t: DataFrame) -> DataFrame:
    return t.groupBy("month_start").agg(
        F.sum("n").alias("tx_count"), F.sum("value").alias("value"), F.sum("gas_price").alias("gas_price")
    ).withColumn("month", month_label("month_start"))


def monthly_tx_count(t: DataFrame) -> DataFrame:
    return _monthly(t).select("month", "tx_count")


def monthly_avg_value(t: DataFrame) -> DataFrame:
    return _monthly(t).select("month", (amount_to_double("value") / F.col("tx_count")).alias("avg_value"))


def monthly_activity(t: DataFrame) -> DataFrame:
    m = _monthly(t)
    return m.select("month", "tx_count", (amount_to_double("value") / F.col("tx_count")).alias("avg_value"))


def monthly_gas_price(t: DataFrame) -> DataFrame:
    total = amount_to_double("gas_price")
    return _monthly(t).select(
        "month",
        total.alias("total_gas_price"),
        "tx_count",
        (total / F.col("tx_count")).alias("avg_gas_price"),
    )


def _contract_rows(contracts: DataFrame) -> DataFrame:
    return maybe_broadcast(contracts.select(F.col("address").alias("_c")).where(F.col("_c").isNotNull()))


def top_contracts(t: DataFrame, contracts: DataFrame, k: int = 10) -> DataFrame:
    receivers = t.where(F.col("to_address").isNotNull()).groupBy("to_address").agg(
        F.sum("value").alias("total")
    )
    joined = receivers.join(_contract_rows(contracts), F.col("to_address") == F.col("_c"))
    best = top_k(joined.select(F.col("_c").alias("address"), "total"), [F.desc("total"), F.asc("address")], k)
    return best.select("address", amount_to_double("total").alias("total_value"))


def monthly_contract_gas(t: DataFrame, contracts: DataFrame) -> DataFrame:
    pairs = t.join(_contract_rows(contracts), F.col("to_address") == F.col("_c"))
    m = pairs.groupBy("month_start").agg(F.sum("gas").alias("total_gas"), F.sum("n").alias("tx_count"))
    return m.select(
        month_label("month_start").alias("month"),
        "total_gas",
        "tx_count",
        (F.col("total_gas") / F.col("tx_count")).alias("avg_gas"),
    )


def scam_matches(t: DataFrame, scams: DataFrame) -> DataFrame:
    """Receiver-month totals joined to every scam report row listing the receiver."""
    reports = maybe_broadcast(
        scams.select(F.col("address").alias("_a"), "id", "category").where(F.col("_a").isNotNull())
    )
    return t.join(reports, F.col("to_address") == F.col("_a"))


def monthly_scam_value(matches: DataFrame, scale: float = SCAM_SCALE) -> DataFrame:
    m = matches.groupBy("month_start", "category").agg(F.sum("value").alias("value"), F.sum("n").alias("n"))
    return m.select(
        month_label("month_start").alias("month"),
        "category",
        (amount_to_double("value") / F.lit(scale)).alias("scaled_value"),
        F.col("n").alias("tx_count"),
    )


def scam_totals(matches: DataFrame, scale: float = SCAM_SCALE) -> DataFrame:
    m = matches.groupBy(F.col("id").alias("scam_id")).agg(F.sum("value").alias("value"), F.sum("n").alias("n"))
    return m.select(
        "scam_id", (amount_to_double("value") / F.lit(scale)).alias("scaled_value"), F.col("n").alias("tx_count")
    )
