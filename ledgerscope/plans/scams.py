"""Value flowing to reported scam addresses.

A match is a (valid transaction, scam report row) pair with equal addresses as exact text;
repeated report rows match again, as in the per-row join. The report table is narrowed to the
columns a query needs and joined through :func:`ledgerscope.operators.joins.match_partials`,
which broadcasts it only under a proven row bound and otherwise pre-aggregates transactions by
receiver before the shuffle join, so a hot receiver never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerscope.functions import amount_to_double, month_label
from ledgerscope.operators.joins import combine_partials, match_partials, maybe_broadcast
from ledgerscope.operators.topk import top_k
from ledgerscope.operators.validity import valid_transactions
from ledgerscope.session import checkpoint_dir

SCALE = 1e20  # scam values are reported in units of 10^20 wei (100 coins)


def _scam_matches(tx, scams, fact_keys=(), dim_cols=(), sums=(), mins=(), maxs=()):
    return match_partials(
        valid_transactions(tx),
        scams,
        fact_key="to_address",
        dim_key="address",
        fact_keys=fact_keys,
        dim_cols=dim_cols,
        sums=sums,
        mins=mins,
        maxs=maxs,
    )


def scaled(total, scale: float = SCALE):
    """Exact total as double, divided by ``scale`` after the sum."""
    return amount_to_double(total) / F.lit(scale)


def monthly_scam_value(tx: DataFrame, scams: DataFrame, scale: float = SCALE) -> DataFrame:
    """Scaled value and count of matches per (UTC month, category as stored)."""
    p = _scam_matches(tx, scams, ["month_start"], ["category"], ["value"])
    m = combine_partials(p, ["month_start", "category"], sums=["value"])
    return m.select(
        month_label("month_start").alias("month"),
        "category",
        scaled("value", scale).alias("scaled_value"),
        F.col("n").alias("tx_count"),
    )


def scam_id_totals(tx: DataFrame, scams: DataFrame) -> DataFrame:
    """Exact value and count of matches per report id."""
    p = _scam_matches(tx, scams, dim_cols=["id"], sums=["value"])
    return combine_partials(p, ["id"], sums=["value"]).select(
        F.col("id").alias("scam_id"), F.col("value").alias("total_value"), F.col("n").alias("tx_count")
    )


def scam_totals(tx: DataFrame, scams: DataFrame, scale: float = SCALE) -> DataFrame:
    """Scaled value and count per report id, unranked."""
    t = scam_id_totals(tx, scams)
    return t.select("scam_id", scaled("total_value", scale).alias("scaled_value"), "tx_count")


def scam_ranking(tx: DataFrame, scams: DataFrame, k: int = 10, scale: float = SCALE) -> DataFrame:
    """The ``k`` report ids that received the most value, ranked on exact totals."""
    t = scam_id_totals(tx, scams)
    best = top_k(t, [F.desc("total_value"), F.asc("scam_id")], k, rank_col="rank")
    return best.select(
        "rank", "scam_id", "total_value", scaled("total_value", scale).alias("scaled_value"), "tx_count"
    )


def scam_category_totals(tx: DataFrame, scams: DataFrame) -> DataFrame:
    """Exact value and count of matches per category as stored."""
    p = _scam_matches(tx, scams, dim_cols=["category"], sums=["value"])
    return combine_partials(p, ["category"], sums=["value"]).select(
        "category", F.col("value").alias("total_value"), F.col("n").alias("tx_count")
    )


def scam_category_normalised(tx: DataFrame, scams: DataFrame) -> DataFrame:
    """Totals per category as stored, next to those of its group: trimmed, lower case, one spelling.

    There are as few rows as hand-typed categories, so the sums over groups run on a tiny table.
    """
    totals = scam_category_totals(tx, scams)
    tidy = F.lower(F.regexp_replace("category", r"^\s+|\s+$", ""))
    grouped = totals.withColumn("category_group", F.when(tidy == "scam", "scamming").otherwise(tidy))
    group = Window.partitionBy("category_group")
    return grouped.withColumn("group_value", F.sum("total_value").over(group).cast("decimal(38,0)")).withColumn(
        "group_count", F.sum("tx_count").over(group)
    )


def scam_status_totals(tx: DataFrame, scams: DataFrame) -> DataFrame:
    """Exact value, count and distinct reports of matches per report status."""
    p = _scam_matches(tx, scams, dim_cols=["status", "id"], sums=["value"])
    per_report = combine_partials(p, ["status", "id"], sums=["value"])
    return per_report.groupBy("status").agg(
        F.sum("value").alias("total_value"),
        F.sum("n").alias("tx_count"),
        F.count(F.lit(1)).alias("reports"),
    )


def scam_activity_span(tx: DataFrame, scams: DataFrame) -> DataFrame:
    """Per paid report: first and last payment time, receiving addresses used, payments."""
    p = _scam_matches(
        tx, scams, ["to_address"], ["id"], mins=["block_timestamp"], maxs=["block_timestamp"]
    )
    per_address = combine_partials(
        p, ["id", "to_address"], mins=["block_timestamp"], maxs=["block_timestamp"]
    )
    return per_address.groupBy(F.col("id").alias("scam_id")).agg(
        F.min("min_block_timestamp").alias("first_seen"),
        F.max("max_block_timestamp").alias("last_seen"),
        F.count(F.lit(1)).alias("addresses"),
        F.sum("n").alias("tx_count"),
    )


def scam_victims(tx: DataFrame, scams: DataFrame) -> DataFrame:
    """Per paid report: distinct senders and exact value received."""
    p = _scam_matches(tx, scams, ["from_address"], ["id"], ["value"])
    per_sender = combine_partials(p, ["id", "from_address"], sums=["value"])
    return per_sender.groupBy(F.col("id").alias("scam_id")).agg(
        F.count(F.lit(1)).alias("victims"), F.sum("value").alias("total_value")
    )


def shared_scam_addresses(scams: DataFrame) -> DataFrame:
    """Addresses listed under two or more distinct report ids, with the sorted ids."""
    pairs = scams.select("address", "id").where(F.col("id").isNotNull()).distinct()
    g = pairs.groupBy("address").agg(
        F.count(F.lit(1)).alias("report_count"), F.sort_array(F.collect_list("id")).alias("report_ids")
    )
    return g.where(F.col("report_count") >= 2)


def scam_unmatched_reports(tx: DataFrame, scams: DataFrame) -> DataFrame:
    """Reports none of whose listed addresses received a valid transaction."""
    listed = scams.select("address").where(F.col("address").isNotNull()).distinct()
    paid = match_partials(
        valid_transactions(tx),
        listed,
        fact_key="to_address",
        dim_key="address",
        fact_keys=["to_address"],
        bound_by=scams.select("address"),
    ).select(F.col("to_address").alias("_paid")).distinct()
    # ``paid`` is at most the listed addresses; adaptive execution sizes this join at run time.
    flagged = scams.join(paid, F.col("address") == F.col("_paid"), "left")
    g = flagged.groupBy(F.col("id").alias("scam_id")).agg(
        F.min("name").alias("name"),
        F.count_distinct("address").alias("addresses"),
        F.count("_paid").alias("_hits"),
    )
    return g.where(F.col("_hits") == 0).select("scam_id", "name", "addresses")


def scam_exposure_by_sender(tx: DataFrame, scams: DataFrame) -> DataFrame:
    """Senders who paid reported scam addresses: payments, exact value paid, and its share of
    everything they sent.

    Each transaction counts once however many reports list its receiver (the join is to the
    distinct listed addresses). The sender totals come from one partial aggregation of all valid
    transactions by sender, joined to the (much smaller) set of exposed senders.
    """
    listed = scams.select("address").where(F.col("address").isNotNull()).distinct()
    valid = valid_transactions(tx)
    p = match_partials(
        valid, listed, fact_key="to_address", dim_key="address", fact_keys=["from_address"],
        sums=["value"], bound_by=scams.select("address"),
    )
    exposed = combine_partials(p, ["from_address"], sums=["value"])
    sent = valid.groupBy("from_address").agg(F.sum("value").alias("sent_value"))
    joined = exposed.join(sent, "from_address")
    return joined.select(
        F.col("from_address").alias("sender"),
        F.col("n").alias("scam_tx_count"),
        F.col("value").alias("scam_value"),
        "sent_value",
        F.when(F.col("sent_value") != 0, amount_to_double("value") / amount_to_double("sent_value")).alias(
            "scam_share"
        ),
    )


def scam_cashout_report(tx: DataFrame, scams: DataFrame) -> DataFrame:
    """Per report: where its addresses sent their money, and how many senders each destination has.

    A destination that many unrelated addresses pay is likely an exchange, which could freeze the
    money. Transfers between addresses of one report aren't payouts.
    """
    sent = tx.where(F.col("block_timestamp").isNotNull() & F.col("to_address").isNotNull())
    listed = scams.select(F.col("id").alias("scam_id"), "address").where(F.col("address").isNotNull()).distinct()
    partials = match_partials(
        sent.where(F.col("value") > 0), listed, "from_address", "address", fact_keys=["to_address"],
        dim_cols=["scam_id"], sums=["value"], maxs=["block_timestamp"], bound_by=scams.select("id"),
    )
    payouts = combine_partials(partials, ["scam_id", "to_address"], sums=["value"], maxs=["block_timestamp"])
    checkpoint_dir(tx.sparkSession)
    own = listed.withColumnRenamed("address", "to_address")
    payouts = payouts.join(own, ["scam_id", "to_address"], "left_anti").checkpoint(eager=True)
    destinations = maybe_broadcast(payouts.select("to_address").distinct(), bound_by=payouts)
    senders = sent.join(destinations, "to_address", "left_semi").groupBy("to_address")
    senders = senders.agg(F.count_distinct("from_address").alias("all_senders"))
    totals = payouts.groupBy("scam_id").agg(F.sum("value").cast("double").alias("paid_out"))
    return payouts.join(totals, "scam_id").join(senders, "to_address").select(
        "scam_id",
        "to_address",
        F.col("n").alias("payouts"),
        F.col("value").cast("decimal(38,0)").alias("total_value"),
        (F.col("value").cast("double") / F.col("paid_out")).alias("value_share"),
        F.col("max_block_timestamp").alias("last_payout"),
        "all_senders",
    )


# DuckDB statements of each result over the raw tables, used by the tests.

_MATCHES = """(SELECT v.*, s.id, s.category, s.status, s.name,
    strftime(DATE '1970-01-01' + CAST(floor(v.block_timestamp / 86400) AS INTEGER), '%Y-%m') AS month
  FROM chain_tx v JOIN scam_reports s ON v.to_address = s.address
  WHERE v.block_timestamp IS NOT NULL)"""

MONTHLY_SCAM_VALUE_SQL = f"""
SELECT month, category, CAST(CAST(sum(value) AS VARCHAR) AS DOUBLE) / 1e20 AS scaled_value,
       count(*) AS tx_count
FROM {_MATCHES} m GROUP BY month, category
"""

SCAM_TOTALS_SQL = f"""
SELECT id AS scam_id, CAST(CAST(sum(value) AS VARCHAR) AS DOUBLE) / 1e20 AS scaled_value,
       count(*) AS tx_count
FROM {_MATCHES} m GROUP BY id
"""

SCAM_RANKING_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY sum(value) DESC, id) AS INTEGER) AS rank, id AS scam_id,
       sum(value) AS total_value, CAST(CAST(sum(value) AS VARCHAR) AS DOUBLE) / 1e20 AS scaled_value,
       count(*) AS tx_count
FROM {_MATCHES} m GROUP BY id ORDER BY total_value DESC, scam_id LIMIT 10
"""

SCAM_CATEGORY_TOTALS_SQL = f"""
SELECT category, sum(value) AS total_value, count(*) AS tx_count FROM {_MATCHES} m GROUP BY category
"""

SCAM_STATUS_TOTALS_SQL = f"""
SELECT status, sum(value) AS total_value, count(*) AS tx_count, count(DISTINCT id) AS reports
FROM {_MATCHES} m GROUP BY status
"""

SCAM_ACTIVITY_SPAN_SQL = f"""
SELECT id AS scam_id, min(block_timestamp) AS first_seen, max(block_timestamp) AS last_seen,
       count(DISTINCT to_address) AS addresses, count(*) AS tx_count
FROM {_MATCHES} m GROUP BY id
"""

SCAM_VICTIMS_SQL = f"""
SELECT id AS scam_id, count(DISTINCT from_address) AS victims, sum(value) AS total_value
FROM {_MATCHES} m GROUP BY id
"""

SHARED_SCAM_ADDRESSES_SQL = """
SELECT address, count(DISTINCT id) AS report_count, list_sort(list_distinct(list(id))) AS report_ids
FROM scam_reports GROUP BY address HAVING count(DISTINCT id) >= 2
"""

SCAM_UNMATCHED_REPORTS_SQL = """
SELECT id AS scam_id, min(name) AS name, count(DISTINCT address) AS addresses
FROM scam_reports s GROUP BY id
HAVING NOT bool_or(address IN (SELECT to_address FROM chain_tx
                               WHERE block_timestamp IS NOT NULL AND to_address IS NOT NULL))
"""

SCAM_ALERTS_SQL = """
SELECT v.hash, v.block_timestamp, v.to_address, v.value, s.id AS scam_id, s.category
FROM chain_tx v JOIN scam_reports s ON v.to_address = s.address
WHERE v.block_timestamp IS NOT NULL
"""

SCAM_EXPOSURE_BY_SENDER_SQL = """
WITH v AS (SELECT * FROM chain_tx WHERE block_timestamp IS NOT NULL),
e AS (SELECT from_address, count(*) AS n, sum(value) AS scam_value FROM v
      WHERE to_address IN (SELECT address FROM scam_reports) GROUP BY from_address),
t AS (SELECT from_address, sum(value) AS sent_value FROM v GROUP BY from_address)
SELECT e.from_address AS sender, n AS scam_tx_count, scam_value, sent_value,
       CASE WHEN sent_value <> 0 THEN CAST(CAST(scam_value AS VARCHAR) AS DOUBLE) / CAST(CAST(sent_value AS VARCHAR) AS DOUBLE) END AS scam_share
FROM e JOIN t ON e.from_address = t.from_address
"""

SCAM_CATEGORY_NORMALISED_SQL = """
WITH t AS (SELECT category, sum(value) AS total_value, count(*) AS tx_count
           FROM chain_tx JOIN scam_reports ON to_address = address
           WHERE block_timestamp IS NOT NULL GROUP BY category),
g AS (SELECT *, CASE WHEN lower(trim(category, E' \\t\\n\\r')) = 'scam' THEN 'scamming'
                     ELSE lower(trim(category, E' \\t\\n\\r')) END AS category_group FROM t)
SELECT *, sum(total_value) OVER (PARTITION BY category_group) AS group_value,
       sum(tx_count) OVER (PARTITION BY category_group) AS group_count FROM g
"""

SCAM_CASHOUT_REPORT_SQL = """
WITH v AS (SELECT * FROM chain_tx WHERE block_timestamp IS NOT NULL AND to_address IS NOT NULL),
l AS (SELECT DISTINCT id, address FROM scam_reports WHERE address IS NOT NULL),
p AS (SELECT l.id, v.to_address, count(*) AS n, sum(v.value) AS total, max(v.block_timestamp) AS last
      FROM v JOIN l ON v.from_address = l.address
      WHERE v.value > 0 AND (l.id, v.to_address) NOT IN (SELECT (id, address) FROM l) GROUP BY l.id, v.to_address),
s AS (SELECT to_address, count(DISTINCT from_address) AS senders FROM v GROUP BY to_address)
SELECT id, to_address, n, total,
       CAST(CAST(total AS VARCHAR) AS DOUBLE) / CAST(CAST(sum(total) OVER (PARTITION BY id) AS VARCHAR) AS DOUBLE),
       last, senders
FROM p JOIN s USING (to_address)
"""
