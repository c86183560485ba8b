"""Per-address views: top receivers and senders, activity profiles, heavy hitters."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerscope.functions import month_label
from ledgerscope.operators.topk import top_k
from ledgerscope.operators.validity import valid_transactions


def _valid(tx: DataFrame) -> DataFrame:
    return tx.where(F.col("block_timestamp").isNotNull())


def _top_by_value(totals: DataFrame, k: int) -> DataFrame:
    best = top_k(totals, [F.desc("total_value"), F.asc("address")], k, rank_col="rank")
    return best.select("rank", "address", "total_value", "tx_count")


def top_receivers(tx: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` non-null receivers with the largest exact value received, ranked."""
    v = _valid(tx).where(F.col("to_address").isNotNull())
    totals = v.groupBy(F.col("to_address").alias("address")).agg(
        F.sum("value").alias("total_value"), F.count(F.lit(1)).alias("tx_count")
    )
    return _top_by_value(totals, k)


def top_senders(tx: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` senders with the largest exact value sent, ranked."""
    totals = _valid(tx).groupBy(F.col("from_address").alias("address")).agg(
        F.sum("value").alias("total_value"), F.count(F.lit(1)).alias("tx_count")
    )
    return _top_by_value(totals, k)


def address_activity(tx: DataFrame) -> DataFrame:
    """Per address: sent and received counts and exact values, first and last activity.

    One partial aggregation by sender and one by receiver (hot addresses collapse map-side in
    each), then a full outer join of the two per-address results, which are already partitioned
    by address; a transfer to oneself counts on both sides. Counts and values are 0 for the side
    an address never took.
    """
    v = _valid(tx)
    sent = v.groupBy(F.col("from_address").alias("address")).agg(
        F.count(F.lit(1)).alias("sent_count"),
        F.sum("value").alias("sent_value"),
        F.min("block_timestamp").alias("_first_sent"),
        F.max("block_timestamp").alias("_last_sent"),
    )
    received = v.where(F.col("to_address").isNotNull()).groupBy(F.col("to_address").alias("address")).agg(
        F.count(F.lit(1)).alias("received_count"),
        F.sum("value").alias("received_value"),
        F.min("block_timestamp").alias("_first_received"),
        F.max("block_timestamp").alias("_last_received"),
    )
    both = sent.join(received, "address", "full")
    zero = F.lit(0).cast("decimal(38,0)")
    return both.select(
        "address",
        F.coalesce("sent_count", F.lit(0).cast("long")).alias("sent_count"),
        F.coalesce("sent_value", zero).alias("sent_value"),
        F.coalesce("received_count", F.lit(0).cast("long")).alias("received_count"),
        F.coalesce("received_value", zero).alias("received_value"),
        F.least("_first_sent", "_first_received").alias("first_seen"),
        F.greatest("_last_sent", "_last_received").alias("last_seen"),
    )


def heavy_hitter_receivers(
    tx: DataFrame,
    min_share: float = 0.01,
    tracked: int = 10_000,
    fan_in: int = 256,
) -> DataFrame:
    """Receivers taking at least ``min_share`` of valid transactions, found with a sketch.

    Every task builds one frequent-items sketch of its rows (``approx_top_k_accumulate`` with
    ``tracked`` counters, so bounded memory, count error below ``3.5 / tracked`` of all rows).
    The sketches are merged as a tree: task sketches into ``fan_in`` groups, then the groups
    into one, so no single task ever merges one sketch per map task. Estimates are compared
    with a cut halfway between the required share and its 0.9 lower tolerance, so every
    receiver at or above ``min_share`` is kept and none far below it.
    """
    v = _valid(tx)
    per_task = v.groupBy(F.spark_partition_id().alias("_task")).agg(
        F.expr(f"approx_top_k_accumulate(to_address, {tracked})").alias("sketch"),
        F.count(F.lit(1)).alias("n"),
    )
    per_group = per_task.groupBy(F.pmod("_task", F.lit(fan_in)).alias("_group")).agg(
        F.expr(f"approx_top_k_combine(sketch, {tracked})").alias("sketch"), F.sum("n").alias("n")
    )
    merged = per_group.agg(
        F.expr(f"approx_top_k_combine(sketch, {tracked})").alias("sketch"), F.sum("n").alias("n")
    )
    # No more receivers than this can reach the share; the margin covers the sketch's error.
    candidates = min(tracked, math.ceil(2 / min_share))
    items = merged.select(
        "n", F.explode(F.expr(f"approx_top_k_estimate(sketch, {candidates})")).alias("t")
    ).where(F.col("t.item").isNotNull())
    cut = min_share * 0.95
    return items.select(
        F.col("t.item").alias("address"), (F.col("t.count") / F.col("n")).alias("est_share")
    ).where(F.col("est_share") >= cut)


def exchange_flows(tx: DataFrame, contracts: DataFrame, min_percent: int = 1) -> DataFrame:
    """Monthly value and count into and out of the addresses that receive most transactions.

    An address is busy when it receives at least ``min_percent`` of all valid rows, so there are at
    most ``100 / min_percent`` of them and the flows are found by a map-side join.
    """
    v = valid_transactions(tx).select("from_address", "to_address", "value", "month_start")
    received = v.groupBy(F.col("to_address").alias("address")).agg(F.count(F.lit(1)).alias("n"))
    busy = received.where(F.col("address").isNotNull() & (F.col("n") * 100 >= min_percent * v.count()))
    busy = F.broadcast(busy.select("address"))

    def side(column: str, name: str) -> DataFrame:
        rows = v.withColumnRenamed(column, "address").join(busy, "address")
        return rows.groupBy("address", "month_start").agg(
            F.sum("value").alias(f"{name}_value"), F.count(F.lit(1)).alias(f"{name}_count")
        )

    known = contracts.select("address").join(busy, "address").distinct().withColumn("is_contract", F.lit(True))
    flows = side("to_address", "in").join(side("from_address", "out"), ["address", "month_start"], "full")
    flows = flows.join(F.broadcast(known), "address", "left")
    value, count = F.lit(0).cast("decimal(38,0)"), F.lit(0).cast("long")
    return flows.select(
        "address",
        month_label("month_start").alias("month"),
        F.coalesce("in_value", value).cast("decimal(38,0)").alias("in_value"),
        F.coalesce("in_count", count).alias("in_count"),
        F.coalesce("out_value", value).cast("decimal(38,0)").alias("out_value"),
        F.coalesce("out_count", count).alias("out_count"),
        F.coalesce("is_contract", F.lit(False)).alias("is_contract"),
    )


def _per_month_sketch_groups(v: DataFrame, fan_in: int) -> list:
    """Grouping of the first sketch level: (month, one of ``fan_in`` groups of map tasks).

    Every map task builds one partial sketch per month it holds; grouping them by task group
    first means no single reducer ever merges one sketch per map task of a busy month.
    """
    return ["month_start", F.pmod(F.spark_partition_id(), F.lit(fan_in)).alias("_group")]


def approx_distinct_senders(tx: DataFrame, lg_k: int = 16, fan_in: int = 256) -> DataFrame:
    """HyperLogLog estimate of distinct senders per month.

    Uses the mergeable DataSketches HLL aggregate with ``2**lg_k`` buckets (relative standard
    error about ``1.04 / sqrt(2**lg_k)``, 0.4% at the default); small months stay in the
    sketch's exact list mode, so their estimate is the exact count. Sketches are merged in two
    levels (task groups, then months).
    """
    v = valid_transactions(tx)
    partial = v.groupBy(*_per_month_sketch_groups(v, fan_in)).agg(
        F.hll_sketch_agg("from_address", lg_k).alias("sketch")
    )
    merged = partial.groupBy("month_start").agg(F.hll_union_agg("sketch").alias("sketch"))
    return merged.select(
        month_label("month_start").alias("month"),
        F.hll_sketch_estimate("sketch").cast("double").alias("est_senders"),
    )


def gas_price_quantiles(tx: DataFrame, k: int = 2000, fan_in: int = 256) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile gas price per month.

    Mergeable KLL quantile sketches (``k`` = 2000 gives a normalised rank error of a few tenths
    of a percent), built per map task and merged in two levels like the distinct counts.
    """
    v = valid_transactions(tx).withColumn("price", F.col("gas_price").cast("double"))
    partial = v.groupBy(*_per_month_sketch_groups(v, fan_in)).agg(
        F.kll_sketch_agg_double("price", k).alias("sketch")
    )
    merged = partial.groupBy("month_start").agg(F.kll_merge_agg_double("sketch", k).alias("sketch"))
    q = F.kll_sketch_get_quantile_double("sketch", F.array(F.lit(0.5), F.lit(0.9), F.lit(0.99)))
    return merged.select(
        month_label("month_start").alias("month"),
        q[0].alias("p50"),
        q[1].alias("p90"),
        q[2].alias("p99"),
    )


def new_addresses_monthly(tx: DataFrame) -> DataFrame:
    """Addresses seen for the first time per UTC month (as sender or receiver), and the total.

    Each valid row contributes its sender and its non-null receiver with the row's month; a
    ``min`` per address (partial aggregation, so hot addresses collapse map-side) gives its
    first month, and the monthly counts get a running total over the (small) monthly series.
    """
    v = valid_transactions(tx)
    sides = v.select(F.col("from_address").alias("address"), "month_start").unionByName(
        v.where(F.col("to_address").isNotNull()).select(F.col("to_address").alias("address"), "month_start")
    )
    first = sides.groupBy("address").agg(F.min("month_start").alias("month_start"))
    per_month = first.groupBy("month_start").agg(F.count(F.lit(1)).alias("new_addresses"))
    w = Window.orderBy("month_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_month.select(
        month_label("month_start").alias("month"),
        "new_addresses",
        F.sum("new_addresses").over(w).alias("total_addresses"),
    )


def address_retention(tx: DataFrame) -> DataFrame:
    """How many addresses of each month's newcomers are active in each later UTC month.

    Rows are first reduced to one per address and month, so an address has a few dozen at most when
    its first month, its cohort, is looked up. ``share`` is relative to the size of the cohort.
    """
    v = valid_transactions(tx)
    sides = v.select(F.col("from_address").alias("address"), "month_start").unionByName(
        v.select(F.col("to_address").alias("address"), "month_start")
    )
    active = sides.where(F.col("address").isNotNull()).distinct()
    cohorts = active.withColumn("cohort", F.min("month_start").over(Window.partitionBy("address")))
    counts = cohorts.groupBy("cohort", "month_start").agg(F.count(F.lit(1)).alias("active"))
    newcomers = F.max(F.when(F.col("month_start") == F.col("cohort"), F.col("active"))).over(Window.partitionBy("cohort"))
    months = (F.year("month_start") - F.year("cohort")) * 12 + F.month("month_start") - F.month("cohort")
    return counts.select(
        month_label("cohort").alias("cohort"),
        month_label("month_start").alias("month"),
        months.alias("months_since"),
        "active",
        (F.col("active") / newcomers).alias("share"),
    )


# DuckDB statements of each result over the raw tables, used by the tests.

TOP_RECEIVERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY sum(value) DESC, to_address) AS INTEGER) AS rank,
       to_address AS address, sum(value) AS total_value, count(*) AS tx_count
FROM chain_tx WHERE block_timestamp IS NOT NULL AND to_address IS NOT NULL
GROUP BY to_address ORDER BY total_value DESC, address LIMIT 10
"""

TOP_SENDERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY sum(value) DESC, from_address) AS INTEGER) AS rank,
       from_address AS address, sum(value) AS total_value, count(*) AS tx_count
FROM chain_tx WHERE block_timestamp IS NOT NULL
GROUP BY from_address ORDER BY total_value DESC, address LIMIT 10
"""

ADDRESS_ACTIVITY_SQL = """
WITH v AS (SELECT * FROM chain_tx WHERE block_timestamp IS NOT NULL),
s AS (SELECT from_address AS address, 1 AS sc, value AS sv, 0 AS rc, CAST(0 AS DECIMAL(38,0)) AS rv, block_timestamp FROM v
      UNION ALL
      SELECT to_address, 0, CAST(0 AS DECIMAL(38,0)), 1, value, block_timestamp FROM v WHERE to_address IS NOT NULL)
SELECT address, sum(sc) AS sent_count, sum(sv) AS sent_value, sum(rc) AS received_count,
       sum(rv) AS received_value, min(block_timestamp) AS first_seen, max(block_timestamp) AS last_seen
FROM s GROUP BY address
"""

NEW_ADDRESSES_MONTHLY_SQL = """
WITH v AS (SELECT *, strftime(DATE '1970-01-01' + CAST(floor(block_timestamp / 86400) AS INTEGER), '%Y-%m') AS month
           FROM chain_tx WHERE block_timestamp IS NOT NULL),
s AS (SELECT from_address AS address, month FROM v UNION ALL SELECT to_address, month FROM v WHERE to_address IS NOT NULL),
f AS (SELECT address, min(month) AS month FROM s GROUP BY address),
m AS (SELECT month, count(*) AS new_addresses FROM f GROUP BY month)
SELECT month, new_addresses, sum(new_addresses) OVER (ORDER BY month) AS total_addresses FROM m
"""

ADDRESS_RETENTION_SQL = """
WITH v AS (SELECT *, date_trunc('month', DATE '1970-01-01' + CAST(floor(block_timestamp / 86400) AS INTEGER)) AS month
           FROM chain_tx WHERE block_timestamp IS NOT NULL),
a AS (SELECT from_address AS address, month FROM v UNION SELECT to_address, month FROM v WHERE to_address IS NOT NULL),
f AS (SELECT address, min(month) AS cohort FROM a GROUP BY address),
s AS (SELECT cohort, count(*) AS newcomers FROM f GROUP BY cohort)
SELECT strftime(cohort, '%Y-%m') AS cohort, strftime(month, '%Y-%m') AS month,
       CAST(date_diff('month', cohort, month) AS INTEGER) AS months_since, count(*) AS active, count(*) / any_value(newcomers) AS share
FROM a JOIN f USING (address) JOIN s USING (cohort) GROUP BY cohort, month
"""

EXCHANGE_FLOWS_SQL = """
WITH v AS (SELECT *, strftime(DATE '1970-01-01' + CAST(floor(block_timestamp / 86400) AS INTEGER), '%Y-%m') AS month
           FROM chain_tx WHERE block_timestamp IS NOT NULL),
b AS (SELECT to_address AS address FROM v WHERE to_address IS NOT NULL
      GROUP BY to_address HAVING count(*) * 100 >= (SELECT count(*) FROM v)),
s AS (SELECT to_address AS address, month, value AS iv, 1 AS ic, CAST(0 AS DECIMAL(38,0)) AS ov, 0 AS oc FROM v
      UNION ALL SELECT from_address, month, CAST(0 AS DECIMAL(38,0)), 0, value, 1 FROM v)
SELECT address, month, sum(iv) AS in_value, sum(ic) AS in_count, sum(ov) AS out_value, sum(oc) AS out_count,
       address IN (SELECT address FROM chain_contracts) AS is_contract
FROM s WHERE address IN (SELECT address FROM b) GROUP BY address, month
"""
