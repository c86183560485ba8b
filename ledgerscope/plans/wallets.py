"""How single wallets behave: money passed on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerscope.functions import amount_to_double
from ledgerscope.plans.ingest import dedupe_transactions

DAY = 86_400


def _flows(tx: DataFrame) -> DataFrame:
    """Value received and spent per address and second; transfers to oneself are left out."""
    moved = dedupe_transactions(tx).where("block_timestamp IS NOT NULL AND value > 0 AND NOT from_address <=> to_address")
    nothing = F.lit(0).cast("decimal(38,0)")
    spent = moved.select(F.col("from_address").alias("address"), "block_timestamp", nothing.alias("received"), F.col("value").alias("spent"))
    received = moved.select(F.col("to_address").alias("address"), "block_timestamp", F.col("value").alias("received"), nothing.alias("spent"))
    both = spent.unionByName(received).where("address IS NOT NULL")
    return both.groupBy("address", F.col("block_timestamp").alias("time")).agg(
        F.sum("received").alias("received"), F.sum("spent").alias("spent")
    )


def pass_through_wallets(tx: DataFrame, within: int = DAY) -> DataFrame:
    """Addresses that spent money at most ``within`` seconds after it arrived, and how much of it.

    An address spends its oldest money first; at equal times it receives before it spends. What it
    spends beyond the money it is known to have is ignored.

    Number the coins an address receives in order of arrival. Its payments then take coins from the
    front, and the number of coins taken so far follows from running sums: with R received and V
    spent, it is V plus the lowest value that R - V ever had (0 at most). Coins that arrived less than
    ``within`` seconds ago are those numbered from R at that earlier time. So each payment passes on
    the overlap of two ranges of numbers, and no pairs of payments are formed.

    All running values are taken within a day and then carried over from day to day, so a busy wallet
    is spread over tasks.
    """
    flows = _flows(tx).withColumn("payment", F.col("time"))
    # For each payment, a row at the earlier time asks for what had been received before it.
    nothing = F.lit(0).cast("decimal(38,0)")
    asked = flows.where("spent > 0").select(
        "address", (F.col("time") - within).alias("time"), nothing.alias("received"), nothing.alias("spent"), "payment"
    )
    rows = flows.withColumn("asks", F.lit(False)).unionByName(asked.withColumn("asks", F.lit(True)))
    rows = rows.withColumn("day", F.floor(F.col("time") / DAY))

    in_day = Window.partitionBy("address", "day").orderBy("time", F.col("asks").desc(), "payment")
    so_far, earlier = (in_day.rowsBetween(Window.unboundedPreceding, end) for end in (0, -1))
    rows = rows.withColumns({"r": F.sum("received").over(so_far), "v": F.sum("spent").over(so_far)})
    rows = rows.withColumns({"low": F.min(F.col("r") - F.col("v")).over(so_far), "low_before": F.min(F.col("r") - F.col("v")).over(earlier)})

    days = Window.partitionBy("address").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = rows.groupBy("address", "day").agg(F.sum("received").alias("r0"), F.sum("spent").alias("v0"), F.min("low").alias("low0"))
    carried = carried.withColumns({"r0": F.coalesce(F.sum("r0").over(days), nothing), "v0": F.coalesce(F.sum("v0").over(days), nothing)})
    carried = carried.withColumn("low0", F.min(F.col("r0") - F.col("v0") + F.col("low0")).over(days))

    def taken(spent: Column, low: str) -> Column:
        return F.col("v0") + spent + F.least(nothing, F.col("low0"), F.col("r0") - F.col("v0") + F.col(low))

    numbered = rows.join(carried, ["address", "day"]).select(
        "address",
        "payment",
        "received",
        F.when(~F.col("asks"), taken(F.col("v"), "low")).alias("to"),
        F.when(~F.col("asks"), taken(F.col("v") - F.col("spent"), "low_before")).alias("from"),
        F.when(F.col("asks"), F.col("r0") + F.col("r")).alias("fresh_from"),
    )
    payments = numbered.groupBy("address", "payment").agg(
        F.sum("received").alias("received"), *[F.max(c).alias(c) for c in ("to", "from", "fresh_from")]
    )
    passed = F.greatest(nothing, F.col("to") - F.greatest("from", "fresh_from"))
    totals = payments.groupBy("address").agg(F.sum("received").alias("received_value"), F.sum(passed).alias("passed_value"))
    share = amount_to_double("passed_value") / amount_to_double("received_value")
    return totals.where("passed_value > 0").withColumn("passed_share", share)
