"""Where each address's first money came from, back to the start of the chain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscope.operators.graph import chain_ends
from ledgerscope.operators.joins import maybe_broadcast
from ledgerscope.plans.ingest import DEDUPE_TRANSACTIONS_SQL, dedupe_transactions
from ledgerscope.session import checkpoint_dir

_PLACE = ("block_timestamp", "block_number", "transaction_index", "hash")


def wallet_funders(tx: DataFrame) -> DataFrame:
    """Per funded address: who paid it first, and the source that this money is traced back to.

    From a funder the trace goes on to its own first payer only if it was funded earlier than it
    paid, so a trace never turns back in time. Wallets with one source were often set up by one owner;
    ``source_wallets`` counts them.
    """
    checkpoint_dir(tx.sparkSession)
    paid = dedupe_transactions(tx).where(
        F.col("block_timestamp").isNotNull() & (F.col("value") > 0) & (F.col("to_address") != F.col("from_address"))
    )
    funding = F.struct(F.struct(*_PLACE).alias("place"), F.col("from_address").alias("funder"))
    first = paid.groupBy(F.col("to_address").alias("address")).agg(F.min(funding).alias("first"))
    first = first.select("address", "first.place", "first.funder").checkpoint()
    funded = first.select(F.col("address").alias("funder"), F.col("place").alias("funder_place"))
    earlier = F.coalesce(F.col("funder_place") < F.col("place"), F.lit(False))
    links = first.join(funded, "funder", "left").select(F.col("address").alias("node"), F.col("funder").alias("next"), earlier.alias("open"))
    traced = chain_ends(links).select(F.col("node").alias("address"), F.col("last").alias("source"), "steps")
    wallets = traced.groupBy("source").agg(F.count(F.lit(1)).alias("source_wallets")).checkpoint()
    found = first.select("address", "funder", F.col("place.block_timestamp").alias("funded_at")).join(traced, "address")
    return found.join(maybe_broadcast(wallets), "source").select(
        "address", "funder", "funded_at", "source", "steps", "source_wallets"
    )


# DuckDB statement of the result over the raw tables, used by the tests.

WALLET_FUNDERS_SQL = f"""
WITH RECURSIVE f AS (
  SELECT to_address AS address, from_address AS funder, block_timestamp AS funded_at,
         row_number() OVER (ORDER BY block_timestamp, block_number, transaction_index, hash) AS place
  FROM ({DEDUPE_TRANSACTIONS_SQL}) d WHERE block_timestamp IS NOT NULL AND value > 0 AND to_address <> from_address),
g AS (SELECT address, arg_min(funder, place) AS funder, arg_min(funded_at, place) AS funded_at, min(place) AS place
      FROM f GROUP BY address),
r AS (SELECT address, funder AS source, place, 1 AS steps FROM g
      UNION ALL SELECT r.address, g.funder, g.place, steps + 1 FROM r JOIN g ON g.address = r.source AND g.place < r.place),
e AS (SELECT address, arg_max(source, steps) AS source, max(steps) AS steps FROM r GROUP BY address)
SELECT address, funder, funded_at, source, steps, count(*) OVER (PARTITION BY source) FROM g JOIN e USING (address)
"""
