"""Block producers and block statistics over valid blocks (rows with a size)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerscope.functions import month_label, utc_month
from ledgerscope.operators.topk import top_k, top_k_per_group
from ledgerscope.operators.validity import valid_blocks


def miner_totals(blocks: DataFrame) -> DataFrame:
    """Total size and number of valid block rows per miner."""
    return (
        blocks.where(F.col("size").isNotNull())
        .groupBy("miner")
        .agg(F.sum("size").alias("total_size"), F.count(F.lit(1)).alias("block_count"))
    )


def top_miners(blocks: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` miners with the most block bytes, ties by miner."""
    best = top_k(miner_totals(blocks), [F.desc("total_size"), F.asc("miner")], k)
    return best.select("miner", "total_size")


def ranked_top_miners(blocks: DataFrame, k: int = 10) -> DataFrame:
    """:func:`top_miners` with a 1..k rank column, for reports."""
    best = top_k(miner_totals(blocks), [F.desc("total_size"), F.asc("miner")], k, rank_col="rank")
    return best.select("rank", "miner", "total_size")


def top_miners_by_count(blocks: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` miners with the most valid block rows, ranked."""
    best = top_k(miner_totals(blocks), [F.desc("block_count"), F.asc("miner")], k, rank_col="rank")
    return best.select("rank", "miner", "block_count")


def miner_share(blocks: DataFrame) -> DataFrame:
    """Each miner's bytes, blocks and share of all valid block bytes.

    The grand total is a scalar subquery (one aggregate row), not a join or a global window.
    """
    totals = miner_totals(blocks)
    grand = blocks.where(F.col("size").isNotNull()).agg(F.sum("size")).scalar()
    return totals.select(
        "miner", "total_size", "block_count", (F.col("total_size") / grand).alias("size_share")
    )


def miner_monthly_size(blocks: DataFrame) -> DataFrame:
    """Total size and count of valid blocks per (miner, UTC month)."""
    g = valid_blocks(blocks).groupBy("miner", "month_start").agg(
        F.sum("size").alias("total_size"), F.count(F.lit(1)).alias("block_count")
    )
    return g.select("miner", month_label("month_start").alias("month"), "total_size", "block_count")


def miner_top_by_month(blocks: DataFrame, k: int = 3) -> DataFrame:
    """Per month, the ``k`` miners with the most block bytes, ranked."""
    g = valid_blocks(blocks).groupBy("month_start", "miner").agg(F.sum("size").alias("total_size"))
    ranked = top_k_per_group(g, ["month_start"], [F.desc("total_size"), F.asc("miner")], k)
    return ranked.select(month_label("month_start").alias("month"), "rank", "miner", "total_size")


def monthly_block_stats(blocks: DataFrame) -> DataFrame:
    """Per month: valid blocks, total and mean size, mean gas fill (gas_limit 0 left out)."""
    fill = F.when(F.col("gas_limit") != 0, F.col("gas_used") / F.col("gas_limit"))
    g = valid_blocks(blocks).groupBy("month_start").agg(
        F.count(F.lit(1)).alias("block_count"),
        F.sum("size").alias("total_size"),
        F.avg(fill).alias("avg_fill"),
    )
    return g.select(
        month_label("month_start").alias("month"),
        "block_count",
        "total_size",
        (F.col("total_size") / F.col("block_count")).alias("avg_size"),
        "avg_fill",
    )


def block_intervals(blocks: DataFrame, bucket_width: int = 10_000) -> DataFrame:
    """Time from each distinct block number's predecessor (next lower number present).

    Consecutive pairs are found without a global sort into one task: numbers are split into
    buckets of ``bucket_width`` consecutive values, so a bucket holds at most that many distinct
    numbers. One shuffle places each bucket in one task; within it the copies of a number are
    dropped and a window gives each number its predecessor. The first number of a bucket takes
    the last number of the nearest lower non-empty bucket from a per-bucket summary (one row per
    bucket), joined back on the bucket.
    """
    bucket = F.floor(F.col("number") / F.lit(bucket_width)).alias("bucket")
    placed = blocks.select(bucket, "number", "timestamp").repartition("bucket")
    distinct = placed.dropDuplicates(["bucket", "number"])
    in_bucket = Window.partitionBy("bucket").orderBy("number")
    with_prev = distinct.select(
        "bucket",
        "number",
        "timestamp",
        F.lag("timestamp").over(in_bucket).alias("prev_ts"),
        F.row_number().over(in_bucket).alias("pos"),
    )
    summary = distinct.groupBy("bucket").agg(F.max_by("timestamp", "number").alias("last_ts"))
    carry = summary.select(
        "bucket", F.lag("last_ts").over(Window.orderBy("bucket")).alias("carry_ts")
    )
    joined = with_prev.join(carry, "bucket", "left")
    prev_ts = F.when(F.col("pos") == 1, F.col("carry_ts")).otherwise(F.col("prev_ts"))
    return joined.select(
        "number", "timestamp", (F.col("timestamp") - prev_ts).alias("interval")
    ).where(F.col("interval").isNotNull())


def block_interval_stats(blocks: DataFrame) -> DataFrame:
    """Per UTC month of the later block: number, mean and largest of the block intervals."""
    iv = block_intervals(blocks)
    g = iv.groupBy(utc_month("timestamp").alias("month")).agg(
        F.count(F.lit(1)).alias("intervals"),
        F.avg("interval").alias("avg_interval"),
        F.max("interval").alias("max_interval"),
    )
    return g


def miner_concentration(blocks: DataFrame, top: int = 5) -> DataFrame:
    """How concentrated block production is per UTC month.

    From per-(month, miner) byte totals: the number of miners, the share of the month's bytes
    held by the largest miner and by the ``top`` largest, and the Herfindahl-Hirschman index
    (sum of squared shares, 1 for a single producer). The top shares come from a per-month top-k,
    which never sorts a whole month in one task.
    """
    per_miner = valid_blocks(blocks).groupBy("month_start", "miner").agg(F.sum("size").alias("bytes"))
    totals = per_miner.groupBy("month_start").agg(
        F.count(F.lit(1)).alias("miners"),
        F.sum("bytes").alias("total"),
        F.sum(F.col("bytes").cast("double") * F.col("bytes").cast("double")).alias("sq"),
    )
    leaders = top_k_per_group(per_miner, ["month_start"], [F.desc("bytes"), F.asc("miner")], top)
    lead = leaders.groupBy("month_start").agg(
        F.max("bytes").alias("top1"), F.sum("bytes").alias("topk")
    )
    joined = totals.join(lead, "month_start")
    return joined.select(
        month_label("month_start").alias("month"),
        "miners",
        (F.col("top1") / F.col("total")).alias("top1_share"),
        (F.col("topk") / F.col("total")).alias(f"top{top}_share"),
        (F.col("sq") / (F.col("total").cast("double") * F.col("total").cast("double"))).alias("hhi"),
    )


# DuckDB statements of each result over the raw tables, used by the tests.

_MONTH_OF_TS = "strftime(DATE '1970-01-01' + CAST(floor(timestamp / 86400) AS INTEGER), '%Y-%m')"

TOP_MINERS_SQL = """
SELECT miner, sum(size) AS total_size FROM chain_blocks WHERE size IS NOT NULL
GROUP BY miner ORDER BY total_size DESC, miner LIMIT 10
"""

TOP_MINERS_BY_COUNT_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, miner) AS INTEGER) AS rank, miner, count(*) AS block_count
FROM chain_blocks WHERE size IS NOT NULL GROUP BY miner ORDER BY block_count DESC, miner LIMIT 10
"""

MINER_SHARE_SQL = """
SELECT miner, sum(size) AS total_size, count(*) AS block_count,
       sum(size) / (SELECT sum(size) FROM chain_blocks WHERE size IS NOT NULL) AS size_share
FROM chain_blocks WHERE size IS NOT NULL GROUP BY miner
"""

MINER_MONTHLY_SIZE_SQL = f"""
SELECT miner, {_MONTH_OF_TS} AS month, sum(size) AS total_size, count(*) AS block_count
FROM chain_blocks WHERE size IS NOT NULL GROUP BY 1, 2
"""

MINER_TOP_BY_MONTH_SQL = f"""
WITH t AS (SELECT {_MONTH_OF_TS} AS month, miner, sum(size) AS total_size
           FROM chain_blocks WHERE size IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY month ORDER BY total_size DESC, miner) AS INTEGER) AS rank FROM t)
SELECT month, rank, miner, total_size FROM r WHERE rank <= 3
"""

MONTHLY_BLOCK_STATS_SQL = f"""
SELECT {_MONTH_OF_TS} AS month, count(*) AS block_count, sum(size) AS total_size,
       sum(size) / count(*) AS avg_size,
       avg(CASE WHEN gas_limit <> 0 THEN gas_used / gas_limit END) AS avg_fill
FROM chain_blocks WHERE size IS NOT NULL GROUP BY 1
"""

BLOCK_INTERVAL_STATS_SQL = """
WITH b AS (SELECT number, min(timestamp) AS timestamp FROM chain_blocks GROUP BY number),
i AS (SELECT timestamp, timestamp - lag(timestamp) OVER (ORDER BY number) AS iv FROM b)
SELECT strftime(DATE '1970-01-01' + CAST(floor(timestamp / 86400) AS INTEGER), '%Y-%m') AS month,
       count(*) AS intervals, avg(iv) AS avg_interval, max(iv) AS max_interval
FROM i WHERE iv IS NOT NULL GROUP BY 1
"""

MINER_TOTALS_SQL = """
SELECT miner, sum(size) AS total_size, count(*) AS block_count FROM chain_blocks WHERE size IS NOT NULL GROUP BY miner
"""

MINER_CONCENTRATION_SQL = f"""
WITH t AS (SELECT {_MONTH_OF_TS} AS month, miner, sum(size) AS bytes
           FROM chain_blocks WHERE size IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY bytes DESC, miner) AS rk FROM t)
SELECT month, count(*) AS miners, max(bytes) / sum(bytes) AS top1_share,
       sum(bytes) FILTER (WHERE rk <= 5) / sum(bytes) AS top5_share,
       sum(CAST(bytes AS DOUBLE) * bytes) / (CAST(sum(bytes) AS DOUBLE) * sum(bytes)) AS hhi
FROM r GROUP BY month
"""
