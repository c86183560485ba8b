"""Saved monthly results as typed, chronological series (the tables behind monthly charts)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscope.functions import pair_json
from ledgerscope.plans.monthly import monthly_tx_count
from ledgerscope.sources.results import read_pair_results


def encode_result_pairs(tx: DataFrame) -> DataFrame:
    """Monthly counts with each month's ``["YYYY-MM",count]`` JSON pair text."""
    return monthly_tx_count(tx).select("month", pair_json("month", "tx_count").alias("pair_json"))


def month_pairs(spark: SparkSession, path: str) -> DataFrame:
    """A saved month-number pair document as ``(month, value)`` rows."""
    return read_pair_results(spark, path).select(F.col("key").alias("month"), "value")


def monthly_series(spark: SparkSession, count_path: str, mean_path: str) -> DataFrame:
    """Count and mean documents as one series table ``(series, month_start, value)``.

    Month labels are parsed as calendar months and rows come ordered by series, then month.
    """
    parts = [
        read_pair_results(spark, path).select(F.lit(name).alias("series"), "key", "value")
        for name, path in (("count", count_path), ("mean", mean_path))
    ]
    both = parts[0].unionByName(parts[1])
    typed = both.select("series", F.to_date("key", "yyyy-MM").alias("month_start"), "value")
    return typed.orderBy("series", "month_start")


# DuckDB statements of each result over the raw tables, used by the tests.

_VALID = """(SELECT *, strftime(DATE '1970-01-01' + CAST(floor(block_timestamp / 86400) AS INTEGER), '%Y-%m') AS month
  FROM chain_tx WHERE block_timestamp IS NOT NULL)"""

ENCODE_RESULT_PAIRS_SQL = f"""
SELECT month, '["' || month || '",' || CAST(count(*) AS VARCHAR) || ']' AS pair_json
FROM {_VALID} v GROUP BY month
"""

READ_PAIR_RESULTS_SQL = f"""
SELECT month, CAST(count(*) AS DOUBLE) AS value FROM {_VALID} v GROUP BY month
"""

MONTHLY_SERIES_SQL = f"""
SELECT series, month_start, value FROM (
  SELECT 'count' AS series, CAST(month || '-01' AS DATE) AS month_start, CAST(count(*) AS DOUBLE) AS value
  FROM {_VALID} v GROUP BY month
  UNION ALL
  SELECT 'mean', CAST(month || '-01' AS DATE), CAST(CAST(sum(value) AS VARCHAR) AS DOUBLE) / count(*)
  FROM {_VALID} v GROUP BY month) s
ORDER BY series, month_start
"""
