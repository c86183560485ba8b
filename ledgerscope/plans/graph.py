"""Analyses of the transfer graph: fund tracing, clusters, importance, cores and rings of addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscope.functions import month_label, month_start_of
from ledgerscope.operators import graph as G
from ledgerscope.operators.density import circular_groups, core_numbers
from ledgerscope.operators.joins import maybe_broadcast
from ledgerscope.plans.ingest import dedupe_transactions
from ledgerscope.session import checkpoint_dir


def _valid(tx: DataFrame) -> DataFrame:
    return tx.where(F.col("block_timestamp").isNotNull())


def _vertices(tx: DataFrame) -> DataFrame:
    v = _valid(tx)
    return (
        v.select(F.col("from_address").alias("node"))
        .unionByName(v.where(F.col("to_address").isNotNull()).select(F.col("to_address").alias("node")))
        .distinct()
    )


def scam_fund_tracing(tx: DataFrame, scams: DataFrame, max_hops: int = 3) -> DataFrame:
    """Every address reachable from a reported scam address in 1..``max_hops`` value transfers.

    Edges are valid transfers with value > 0 and a receiver, time order ignored; the hop is the
    shortest path length from any listed address (exact text).
    """
    edges = _valid(tx).where((F.col("value") > 0) & F.col("to_address").isNotNull()).select(
        F.col("from_address").alias("src"), F.col("to_address").alias("dst")
    )
    seeds = scams.where(F.col("address").isNotNull()).select(F.col("address").alias("node"))
    hops = G.shortest_hops(edges, seeds, max_hops)
    return hops.select(F.col("node").alias("address"), F.col("hop").cast("int").alias("hop"))


def address_clusters(tx: DataFrame) -> DataFrame:
    """Connected components of the undirected transfer graph, labelled by smallest address."""
    v = _valid(tx).where(F.col("to_address").isNotNull())
    edges = v.select(F.col("from_address").alias("a"), F.col("to_address").alias("b"))
    labels = G.connected_components(edges, _vertices(tx))
    return labels.select(F.col("node").alias("address"), F.col("label").alias("cluster"))


def address_rank(tx: DataFrame, damping: float = 0.85) -> DataFrame:
    """PageRank of addresses, each link weighted by its number of valid transfers."""
    v = _valid(tx).where(F.col("to_address").isNotNull())
    weighted = v.groupBy(F.col("from_address").alias("src"), F.col("to_address").alias("dst")).agg(
        F.count(F.lit(1)).cast("double").alias("w")
    )
    ranks = G.pagerank(weighted, _vertices(tx), damping=damping)
    return ranks.select(F.col("node").alias("address"), "rank")


def core_wallets(tx: DataFrame) -> DataFrame:
    """Per address: how many others it traded with, and how deep it sits in the centre of the graph."""
    v = _valid(tx).where(F.col("to_address").isNotNull())
    edges = v.select(F.col("from_address").alias("a"), F.col("to_address").alias("b"))
    return core_numbers(edges, _vertices(tx)).withColumnRenamed("node", "address")


def circular_transfers(tx: DataFrame) -> DataFrame:
    """Per month: addresses among which money can return to its sender, and what they moved inside.

    A transaction counts once, in the placement that deduplication keeps, if it moves value between
    two addresses. Transfers between the same two addresses are added up before the search.
    """
    checkpoint_dir(tx.sparkSession)
    moved = _valid(dedupe_transactions(tx)).where("value > 0 AND to_address IS NOT NULL AND from_address <> to_address")
    month = month_label(month_start_of("block_timestamp")).alias("month")
    flows = moved.groupBy(month, "from_address", "to_address").agg(F.sum("value").alias("value")).checkpoint()
    named = flows.select(
        F.concat("month", "from_address").alias("src"), F.concat("month", "to_address").alias("dst"), "value"
    )
    rings = circular_groups(named).checkpoint()
    members = maybe_broadcast(rings)
    start, end = (members.select(F.col("node").alias(c), F.col("ring").alias(f"{c}_ring")) for c in ("src", "dst"))
    inside = named.join(start, "src").join(end, "dst").where("src_ring = dst_ring")
    nothing = F.lit(0).cast("decimal(38,0)")
    sides = inside.select(F.col("src").alias("node"), F.col("value").alias("sent"), nothing.alias("received")).unionByName(
        inside.select(F.col("dst").alias("node"), nothing.alias("sent"), F.col("value").alias("received"))
    )
    sums = sides.groupBy("node").agg(F.sum("sent").alias("sent_inside"), F.sum("received").alias("received_inside"))
    sizes = rings.groupBy("ring").agg(F.count(F.lit(1)).alias("ring_size"))
    return rings.join(sizes, "ring").join(sums, "node").select(
        F.substring("node", 1, 7).alias("month"),
        F.expr("substring(node, 8)").alias("address"),
        F.expr("substring(ring, 8)").alias("ring"),
        "ring_size",
        "sent_inside",
        "received_inside",
    )


# DuckDB statements of the exact results over the raw tables, used by the tests (recursive
# queries that enumerate reachable pairs: fine for test tables, not a plan for large graphs).

SCAM_FUND_TRACING_SQL = """
WITH RECURSIVE edges AS (
  SELECT DISTINCT from_address AS s, to_address AS d FROM chain_tx
  WHERE block_timestamp IS NOT NULL AND value > 0 AND to_address IS NOT NULL),
seeds AS (SELECT DISTINCT address AS n FROM scam_reports WHERE address IS NOT NULL),
r(n, h) AS (
  SELECT n, 0 FROM seeds
  UNION
  SELECT e.d, r.h + 1 FROM r JOIN edges e ON r.n = e.s WHERE r.h < 3)
SELECT n AS address, CAST(min(h) AS INTEGER) AS hop FROM r GROUP BY n HAVING min(h) > 0
"""

ADDRESS_CLUSTERS_SQL = """
WITH RECURSIVE v AS (
  SELECT * FROM chain_tx WHERE block_timestamp IS NOT NULL),
e AS (
  SELECT from_address AS a, to_address AS b FROM v WHERE to_address IS NOT NULL
  UNION SELECT to_address, from_address FROM v WHERE to_address IS NOT NULL),
nodes AS (SELECT from_address AS n FROM v UNION SELECT to_address FROM v WHERE to_address IS NOT NULL),
r(n, m) AS (
  SELECT n, n FROM nodes
  UNION
  SELECT e.b, r.m FROM r JOIN e ON r.n = e.a)
SELECT n AS address, min(m) AS cluster FROM r GROUP BY n
"""
