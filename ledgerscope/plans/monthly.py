"""Monthly and daily activity series over valid transactions.

All of these group by the UTC calendar month (or day) of ``block_timestamp``. Grouping uses the
month's first day as a DATE key and turns it into a 'YYYY-MM' label after aggregating, so the
label is formatted once per month, not once per row. Amount sums are exact ``decimal(38,0)``
and converted to double only once, after the sum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerscope.functions import amount_to_double, month_label, utc_date, value_band
from ledgerscope.operators.validity import valid_transactions


def transactions_view(tx: DataFrame) -> DataFrame:
    """Valid transactions with their UTC month label, repeats kept, columns unchanged."""
    return valid_transactions(tx).select(
        "hash",
        "from_address",
        "to_address",
        "value",
        "gas",
        "gas_price",
        "block_timestamp",
        month_label("month_start").alias("month"),
    )


def _by_month(tx: DataFrame, *aggs) -> DataFrame:
    grouped = valid_transactions(tx).groupBy("month_start").agg(*aggs)
    return grouped.withColumn("month", month_label("month_start"))


def monthly_tx_count(tx: DataFrame) -> DataFrame:
    """Number of valid transactions per UTC month."""
    return _by_month(tx, F.count(F.lit(1)).alias("tx_count")).select("month", "tx_count")


def monthly_avg_value(tx: DataFrame) -> DataFrame:
    """Mean value per valid transaction per month: exact sum, as double, over the count."""
    m = _by_month(tx, F.sum("value").alias("total"), F.count(F.lit(1)).alias("n"))
    return m.select("month", (amount_to_double("total") / F.col("n")).alias("avg_value"))


def monthly_activity(tx: DataFrame) -> DataFrame:
    """Count and mean value per month from one scan and one aggregation."""
    m = _by_month(tx, F.count(F.lit(1)).alias("tx_count"), F.sum("value").alias("total"))
    return m.select(
        "month", "tx_count", (amount_to_double("total") / F.col("tx_count")).alias("avg_value")
    )


def monthly_gas_price(tx: DataFrame) -> DataFrame:
    """Gas price total (exact, then double), count and mean per month."""
    m = _by_month(tx, F.sum("gas_price").alias("total"), F.count(F.lit(1)).alias("tx_count"))
    total = amount_to_double("total")
    return m.select(
        "month",
        total.alias("total_gas_price"),
        "tx_count",
        (total / F.col("tx_count")).alias("avg_gas_price"),
    )


def monthly_value_total(tx: DataFrame) -> DataFrame:
    """Exact value total and count per month."""
    m = _by_month(tx, F.sum("value").alias("total_value"), F.count(F.lit(1)).alias("tx_count"))
    return m.select("month", "total_value", "tx_count")


def daily_tx_count(tx: DataFrame) -> DataFrame:
    """Count and exact value per UTC calendar day."""
    v = tx.where(F.col("block_timestamp").isNotNull())
    return v.groupBy(utc_date("block_timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("tx_count"), F.sum("value").alias("total_value")
    )


def monthly_growth(tx: DataFrame) -> DataFrame:
    """Month-over-month change in the count; null when the previous calendar month is empty.

    The window runs over the monthly series (one row per month), never over transactions.
    """
    m = valid_transactions(tx).groupBy("month_start").agg(F.count(F.lit(1)).alias("tx_count"))
    w = Window.orderBy("month_start")
    prev_month = F.lag("month_start").over(w)
    prev_count = F.lag("tx_count").over(w)
    with_prev = m.select(
        "month_start",
        "tx_count",
        F.when(prev_month == F.add_months("month_start", -1), prev_count).alias("prev_tx_count"),
    )
    return with_prev.select(
        month_label("month_start").alias("month"),
        "tx_count",
        "prev_tx_count",
        (F.col("tx_count") / F.col("prev_tx_count") - F.lit(1.0)).alias("growth"),
    )


def cumulative_value(tx: DataFrame) -> DataFrame:
    """Exact value per month and the running total since the first month of the data."""
    m = valid_transactions(tx).groupBy("month_start").agg(F.sum("value").alias("total_value"))
    w = Window.orderBy("month_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return m.select(
        month_label("month_start").alias("month"),
        "total_value",
        F.sum("total_value").over(w).alias("cumulative_value"),
    )


def empty_receiver_activity(tx: DataFrame) -> DataFrame:
    """Contract creations (null receiver) per month: count, gas and exact value."""
    v = tx.where(F.col("to_address").isNull())
    return _by_month(
        v,
        F.count(F.lit(1)).alias("creations"),
        F.sum("gas").alias("total_gas"),
        F.sum("value").alias("total_value"),
    ).select("month", "creations", "total_gas", "total_value")


def value_band_distribution(tx: DataFrame) -> DataFrame:
    """Transactions per month and order of magnitude of value (number of digits; 0 for 0)."""
    v = valid_transactions(tx)
    g = v.groupBy("month_start", value_band("value").alias("band")).agg(
        F.count(F.lit(1)).alias("tx_count")
    )
    return g.select(month_label("month_start").alias("month"), "band", "tx_count")


def late_arrivals(tx: DataFrame, late_after_seconds: int = 86400) -> DataFrame:
    """Per month: valid rows, rows stored more than a day after their block time, largest delay."""
    delay = F.unix_seconds("load_time") - F.col("block_timestamp")
    v = valid_transactions(tx).withColumn("delay", delay)
    return _by_month(
        v,
        F.count(F.lit(1)).alias("tx_count"),
        F.count(F.when(F.col("delay") > late_after_seconds, F.lit(1))).alias("late_count"),
        F.max("delay").alias("max_delay"),
    ).select("month", "tx_count", "late_count", "max_delay")


def contract_call_share(tx: DataFrame) -> DataFrame:
    """Per month: valid transactions, those carrying call data (input other than '0x'), their
    share, and the gas they were allowed; separates contract use from plain value transfers."""
    is_call = F.col("input").isNotNull() & (F.col("input") != "0x")
    m = _by_month(
        tx,
        F.count(F.lit(1)).alias("tx_count"),
        F.count(F.when(is_call, F.lit(1))).alias("call_count"),
        F.sum(F.when(is_call, F.col("gas"))).alias("call_gas"),
    )
    return m.select(
        "month",
        "tx_count",
        "call_count",
        (F.col("call_count") / F.col("tx_count")).alias("call_share"),
        "call_gas",
    )


# DuckDB statements of each result over the raw tables, used by the tests.

VALID_TX_SQL = """
SELECT *, strftime(DATE '1970-01-01' + CAST(floor(block_timestamp / 86400) AS INTEGER), '%Y-%m') AS month
FROM chain_tx WHERE block_timestamp IS NOT NULL
"""

TRANSACTIONS_VIEW_SQL = f"""
SELECT hash, from_address, to_address, value, gas, gas_price, block_timestamp, month
FROM ({VALID_TX_SQL}) v
"""

MONTHLY_TX_COUNT_SQL = f"""
SELECT month, count(*) AS tx_count FROM ({VALID_TX_SQL}) v GROUP BY month
"""

MONTHLY_AVG_VALUE_SQL = f"""
SELECT month, CAST(CAST(sum(value) AS VARCHAR) AS DOUBLE) / count(*) AS avg_value
FROM ({VALID_TX_SQL}) v GROUP BY month
"""

MONTHLY_ACTIVITY_SQL = f"""
SELECT month, count(*) AS tx_count, CAST(CAST(sum(value) AS VARCHAR) AS DOUBLE) / count(*) AS avg_value
FROM ({VALID_TX_SQL}) v GROUP BY month
"""

MONTHLY_GAS_PRICE_SQL = f"""
SELECT month, CAST(CAST(sum(gas_price) AS VARCHAR) AS DOUBLE) AS total_gas_price,
       count(*) AS tx_count,
       CAST(CAST(sum(gas_price) AS VARCHAR) AS DOUBLE) / count(*) AS avg_gas_price
FROM ({VALID_TX_SQL}) v GROUP BY month
"""

MONTHLY_VALUE_TOTAL_SQL = f"""
SELECT month, sum(value) AS total_value, count(*) AS tx_count FROM ({VALID_TX_SQL}) v GROUP BY month
"""

DAILY_TX_COUNT_SQL = """
SELECT DATE '1970-01-01' + CAST(floor(block_timestamp / 86400) AS INTEGER) AS day,
       count(*) AS tx_count, sum(value) AS total_value
FROM chain_tx WHERE block_timestamp IS NOT NULL GROUP BY 1
"""

MONTHLY_GROWTH_SQL = f"""
WITH m AS (SELECT month, count(*) AS tx_count FROM ({VALID_TX_SQL}) v GROUP BY month)
SELECT m.month, m.tx_count, p.tx_count AS prev_tx_count,
       m.tx_count / p.tx_count - 1 AS growth
FROM m LEFT JOIN m p
  ON strftime(CAST(m.month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m') = p.month
"""

CUMULATIVE_VALUE_SQL = f"""
WITH m AS (SELECT month, sum(value) AS total_value FROM ({VALID_TX_SQL}) v GROUP BY month)
SELECT month, total_value, sum(total_value) OVER (ORDER BY month) AS cumulative_value FROM m
"""

EMPTY_RECEIVER_ACTIVITY_SQL = f"""
SELECT month, count(*) AS creations, sum(gas) AS total_gas, sum(value) AS total_value
FROM ({VALID_TX_SQL}) v WHERE to_address IS NULL GROUP BY month
"""

VALUE_BAND_DISTRIBUTION_SQL = f"""
SELECT month, CASE WHEN value = 0 THEN 0 ELSE length(CAST(abs(value) AS VARCHAR)) END AS band,
       count(*) AS tx_count
FROM ({VALID_TX_SQL}) v GROUP BY 1, 2
"""

LATE_ARRIVALS_SQL = f"""
SELECT month, count(*) AS tx_count,
       count(*) FILTER (WHERE epoch(load_time)::BIGINT - block_timestamp > 86400) AS late_count,
       max(CAST(floor(epoch(load_time)) AS BIGINT) - block_timestamp) AS max_delay
FROM ({VALID_TX_SQL}) v GROUP BY month
"""

CONTRACT_CALL_SHARE_SQL = f"""
SELECT month, count(*) AS tx_count,
       count(*) FILTER (WHERE input IS NOT NULL AND input <> '0x') AS call_count,
       count(*) FILTER (WHERE input IS NOT NULL AND input <> '0x') / count(*) AS call_share,
       sum(gas) FILTER (WHERE input IS NOT NULL AND input <> '0x') AS call_gas
FROM ({VALID_TX_SQL}) v GROUP BY month
"""
