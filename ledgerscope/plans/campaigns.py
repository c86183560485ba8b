"""Scam reports that share addresses, taken together as campaigns."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerscope.operators.graph import connected_components
from ledgerscope.operators.joins import combine_partials, match_partials, maybe_broadcast
from ledgerscope.plans.ingest import DEDUPE_TRANSACTIONS_SQL, dedupe_transactions
from ledgerscope.session import checkpoint_dir


def tidy_address(name: str) -> Column:
    """An address without white space around it, its letters A to Z in lower case."""
    return F.translate(F.btrim(F.col(name), F.lit(" \t\r\n")), ascii_uppercase, ascii_lowercase)


def scam_campaigns(tx: DataFrame, scams: DataFrame) -> DataFrame:
    """Per report id: its campaign (the smallest id in it), and what the campaign took from how many victims.

    Each address links its reports to the smallest of them, so an address under very many reports
    gives as many links, not one per pair. Money moved within a campaign is no taking.
    """
    checkpoint_dir(tx.sparkSession)
    listed = scams.where("id IS NOT NULL").select("id", tidy_address("address").alias("address")).distinct().checkpoint()
    shared = listed.where("address != ''")
    smallest = shared.groupBy("address").agg(F.min("id").alias("a"))
    links = shared.join(smallest, "address").select("a", F.col("id").alias("b"))
    reports = connected_components(links, listed.select(F.col("id").alias("node")))
    reports = reports.select(F.col("node").alias("id"), F.col("label").alias("campaign"))
    members = shared.join(reports, "id").select("campaign", "address").distinct().checkpoint()

    paid = dedupe_transactions(tx).where(F.col("block_timestamp").isNotNull() & (F.col("value") > 0))
    paid = paid.select(tidy_address("from_address").alias("sender"), tidy_address("to_address").alias("receiver"), "value")
    partials = match_partials(paid, members, "receiver", "address", ["sender"], ["campaign"], sums=["value"])
    senders = combine_partials(partials, ["campaign", "sender"], sums=["value"])
    own = maybe_broadcast(members.withColumnRenamed("address", "sender"))
    takings = senders.join(own, ["campaign", "sender"], "left_anti").groupBy("campaign").agg(
        F.sum("n").alias("takings"), F.sum("value").alias("total_value"), F.count("sender").alias("victims")
    )
    sizes = reports.groupBy("campaign").agg(F.count(F.lit(1)).alias("reports"))
    none = F.lit(0)
    return reports.join(sizes.join(takings, "campaign", "left"), "campaign").select(
        F.col("id").alias("scam_id"),
        "campaign",
        "reports",
        F.coalesce("takings", none).alias("takings"),
        F.coalesce("total_value", none).cast("decimal(38,0)").alias("total_value"),
        F.coalesce("victims", none).alias("victims"),
    )


# DuckDB statement of the result over the raw tables, used by the tests.

_TIDY = "lower(trim({}, E' \\t\\r\\n'))"

SCAM_CAMPAIGNS_SQL = f"""
WITH RECURSIVE l AS (SELECT DISTINCT id, {_TIDY.format("address")} AS address FROM scam_reports),
n AS (SELECT DISTINCT a.id AS a, b.id AS b FROM l a JOIN l b ON a.address = b.address AND a.address <> ''),
r AS (SELECT DISTINCT id, id AS reached FROM l UNION SELECT r.id, n.b FROM r JOIN n ON n.a = r.reached),
c AS (SELECT id, min(reached) AS campaign, count(*) AS reports FROM r GROUP BY id),
m AS (SELECT DISTINCT campaign, address FROM c JOIN l USING (id) WHERE address <> ''),
v AS (SELECT {_TIDY.format("from_address")} AS sender, {_TIDY.format("to_address")} AS receiver, value
      FROM ({DEDUPE_TRANSACTIONS_SQL}) d WHERE block_timestamp IS NOT NULL AND value > 0),
t AS (SELECT campaign, count(*) AS takings, sum(value) AS total_value, count(DISTINCT sender) AS victims
      FROM v JOIN m ON receiver = address
      WHERE NOT EXISTS (SELECT 1 FROM m o WHERE o.campaign = m.campaign AND o.address = v.sender) GROUP BY campaign)
SELECT id, campaign, reports, coalesce(takings, 0), coalesce(total_value, 0), coalesce(victims, 0)
FROM c LEFT JOIN t USING (campaign)
"""
