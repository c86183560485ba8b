"""Upkeep of a stored monthly result when new export files arrive.

The stored result is a Parquet table with one partition per month, so a refresh replaces the months
that changed and leaves the files of all others alone. What a month should hold follows from the
transaction table and the new lines alone, never from the stored result. A refresh that stopped
half-way can therefore be run again, and it does not matter whether the table has already taken in
the same lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscope.functions import amount_to_double, month_label
from ledgerscope.operators.joins import maybe_broadcast
from ledgerscope.operators.validity import valid_transactions
from ledgerscope.plans.ingest import MERGE_TRANSACTION_BATCH_SQL, new_transactions
from ledgerscope.session import checkpoint_dir
from ledgerscope.sinks.versioned import write_partitioned_once
from ledgerscope.sources import lines as L

_STORED = "tx_count long, total_value decimal(38,0), avg_value double, month string"


def monthly_effect(tx: DataFrame, lines: DataFrame) -> DataFrame:
    """Per month: valid transactions and their exact value before and after a merge of ``lines``.

    The merge replaces all rows of ``tx`` whose hash is among the new lines. One narrow scan marks
    those rows and sums up the months with and without them, so no merged table is needed.
    """
    new = new_transactions(lines).select("hash", "block_timestamp", "value").checkpoint()
    replaced = maybe_broadcast(new.select(F.col("hash").alias("new_hash")))
    rows = tx.select("hash", "block_timestamp", "value").join(replaced, F.col("hash") == F.col("new_hash"), "left")
    before, after = F.lit(True), F.col("new_hash").isNull()
    stored = rows.select("block_timestamp", "value", before.alias("before"), after.alias("after"))
    added = new.select("block_timestamp", "value", F.lit(False).alias("before"), F.lit(True).alias("after"))
    return valid_transactions(stored.unionByName(added)).groupBy(month_label("month_start").alias("month")).agg(
        F.count_if("before").alias("old_tx_count"),
        F.sum(F.when(F.col("before"), F.col("value"))).alias("old_value"),
        F.count_if("after").alias("tx_count"),
        F.sum(F.when(F.col("after"), F.col("value"))).alias("total_value"),
    )


def write_monthly_activity(tx: DataFrame, folder: str) -> None:
    """Store the monthly activity of ``tx`` from scratch."""
    months = valid_transactions(tx).groupBy(month_label("month_start").alias("month")).agg(
        F.count(F.lit(1)).alias("tx_count"), F.sum("value").alias("total_value")
    )
    write_partitioned_once(_with_mean(months), folder, "month")


def _with_mean(months: DataFrame) -> DataFrame:
    mean = F.try_divide(amount_to_double("total_value"), F.col("tx_count"))
    return months.select("tx_count", "total_value", mean.alias("avg_value"), "month")


def read_monthly_activity(spark, folder: str) -> DataFrame:
    """The stored months that have transactions."""
    return spark.read.schema(_STORED).parquet(folder).where("tx_count > 0").select("month", "tx_count", "avg_value")


def refresh_monthly_activity(tx: DataFrame, lines: DataFrame, folder: str, quarantine: str) -> DataFrame:
    """Bring the result stored in ``folder`` up to date with the new export ``lines``.

    Rejected lines go to ``quarantine``, and so do transaction lines without a hash (``missing_hash``),
    which cannot be merged. Returns every month of the table before or after the merge, with its
    count and mean now, its count before, and whether the lines changed it.
    """
    spark = tx.sparkSession
    checkpoint_dir(spark)
    unkeyed = L.parse_transaction_lines(lines).where(F.col("hash").isNull()).select("line_id")
    unkeyed = lines.join(unkeyed, "line_id", "left_semi").withColumn("reason", F.lit("missing_hash"))
    rejected = L.quarantine_bad_lines(lines)
    write_partitioned_once(rejected.unionByName(unkeyed.select(*rejected.columns)), quarantine, "source", "batch_id")
    effect = monthly_effect(tx, lines).checkpoint()
    now = _with_mean(effect)
    stored = spark.read.schema(_STORED).parquet(folder)
    same = [now[c].eqNullSafe(stored[c]) for c in ("month", "tx_count", "total_value")]
    outdated = now.join(stored, same, "left_anti").checkpoint()  # read before its partitions are replaced
    if not outdated.isEmpty():
        write_partitioned_once(outdated, folder, "month")
    changed = (F.col("tx_count") != F.col("old_tx_count")) | ~F.col("total_value").eqNullSafe(F.col("old_value"))
    changes = effect.select("month", "old_tx_count", changed.alias("changed"))
    read_back = spark.read.schema(_STORED).parquet(folder).select("month", "tx_count", "avg_value")
    return read_back.join(changes, "month").select("month", "tx_count", "avg_value", "old_tx_count", "changed")


# DuckDB statement of the result over the raw tables, used by the tests.

_MONTHS = """SELECT strftime(DATE '1970-01-01' + CAST(floor(block_timestamp / 86400) AS INTEGER), '%Y-%m') AS month,
  count(*) AS n, sum(value) AS v FROM {} WHERE block_timestamp IS NOT NULL GROUP BY 1"""

MONTHLY_REFRESH_SQL = f"""
WITH merged AS ({MERGE_TRANSACTION_BATCH_SQL}),
o AS ({_MONTHS.format("chain_tx")}), m AS ({_MONTHS.format("merged")})
SELECT coalesce(o.month, m.month) AS month, coalesce(m.n, 0) AS tx_count,
       CAST(CAST(m.v AS VARCHAR) AS DOUBLE) / m.n AS avg_value, coalesce(o.n, 0) AS old_tx_count,
       o.n IS DISTINCT FROM m.n OR o.v IS DISTINCT FROM m.v AS changed
FROM o FULL JOIN m ON o.month = m.month
"""
