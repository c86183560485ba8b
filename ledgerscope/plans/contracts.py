"""Value and gas sent to contracts.

Contract rows are never deduplicated unless a query says so: an address listed twice in the
contract table yields two joined rows and doubles its share, as the per-row join semantics
require. Queries that count a transaction once per contract address join to the distinct
address set instead. Facts are always reduced before they meet the contract table (see
:mod:`ledgerscope.operators.joins`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerscope.functions import amount_to_double, month_label, month_start_of
from ledgerscope.operators import joins
from ledgerscope.operators.joins import combine_partials, match_partials, maybe_broadcast
from ledgerscope.operators.topk import top_k, top_k_per_group
from ledgerscope.operators.validity import valid_transactions


def contract_value_totals(tx: DataFrame, contracts: DataFrame) -> DataFrame:
    """Exact value and count received by every contract row that was paid at least once.

    Under the broadcast bound the contract addresses filter the transactions map-side first (a
    broadcast semi join), so only payments to contracts are aggregated and shuffled. Beyond it,
    receivers are reduced to one total each (partial aggregation collapses hot receivers) before
    a shuffle join with the contract rows. Either way each contract row gets its address's total,
    so an address listed twice yields two rows.
    """
    rows = contracts.select(F.col("address").alias("_c")).where(F.col("_c").isNotNull())
    paid = tx.where(F.col("block_timestamp").isNotNull() & F.col("to_address").isNotNull())
    if joins.is_bounded(rows, joins.DEFAULT_BROADCAST_ROWS):
        rows = F.broadcast(rows)
        paid = paid.join(rows, F.col("to_address") == F.col("_c"), "left_semi")
    totals = paid.groupBy("to_address").agg(
        F.sum("value").alias("total"), F.count(F.lit(1)).alias("tx_count")
    )
    joined = totals.join(rows, F.col("to_address") == F.col("_c"))
    return joined.select(F.col("_c").alias("address"), F.col("total").alias("total_value"), "tx_count")


def top_contracts(tx: DataFrame, contracts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` contract rows that received the most value, ranked on exact totals."""
    totals = contract_value_totals(tx, contracts)
    best = top_k(totals, [F.desc("total_value"), F.asc("address")], k)
    return best.select("address", amount_to_double("total_value").alias("total_value"))


def ranked_top_contracts(tx: DataFrame, contracts: DataFrame, k: int = 10) -> DataFrame:
    """:func:`top_contracts` with a 1..k rank column, for reports."""
    totals = contract_value_totals(tx, contracts)
    best = top_k(totals, [F.desc("total_value"), F.asc("address")], k, rank_col="rank")
    return best.select("rank", "address", amount_to_double("total_value").alias("total_value"))


def _contract_pairs(tx: DataFrame, contracts: DataFrame, fact_keys, sums) -> DataFrame:
    facts = valid_transactions(tx)
    return match_partials(
        facts,
        contracts.select("address"),
        fact_key="to_address",
        dim_key="address",
        fact_keys=fact_keys,
        sums=sums,
    )


def monthly_contract_gas(tx: DataFrame, contracts: DataFrame) -> DataFrame:
    """Gas total, count and mean of (transaction, contract row) pairs per month."""
    pairs = _contract_pairs(tx, contracts, ["month_start"], ["gas"])
    m = combine_partials(pairs, ["month_start"], sums=["gas"])
    return m.select(
        month_label("month_start").alias("month"),
        F.col("gas").alias("total_gas"),
        F.col("n").alias("tx_count"),
        (F.col("gas") / F.col("n")).alias("avg_gas"),
    )


def monthly_contract_value(tx: DataFrame, contracts: DataFrame) -> DataFrame:
    """Exact value total and count of (transaction, contract row) pairs per month."""
    pairs = _contract_pairs(tx, contracts, ["month_start"], ["value"])
    m = combine_partials(pairs, ["month_start"], sums=["value"])
    return m.select(
        month_label("month_start").alias("month"),
        F.col("value").alias("total_value"),
        F.col("n").alias("tx_count"),
    )


def _contract_addresses(contracts: DataFrame, where=None) -> DataFrame:
    c = contracts if where is None else contracts.where(where)
    return c.select("address").where(F.col("address").isNotNull()).distinct()


def monthly_contract_share(tx: DataFrame, contracts: DataFrame) -> DataFrame:
    """Share of each month's valid transactions whose receiver is a known contract.

    Each transaction counts once however often its receiver is listed, so the join is to the
    distinct address set. One pass over the transactions gives both counts: receivers are first
    reduced to (receiver, month) counts, then flagged by a left join to the address set.
    """
    per_receiver = valid_transactions(tx).groupBy("to_address", "month_start").agg(
        F.count(F.lit(1)).alias("n")
    )
    addresses = maybe_broadcast(
        _contract_addresses(contracts).withColumnRenamed("address", "_c"), bound_by=contracts.select("address")
    )
    flagged = per_receiver.join(addresses, F.col("to_address") == F.col("_c"), "left")
    m = flagged.groupBy("month_start").agg(
        F.sum("n").alias("tx_count"),
        F.coalesce(F.sum(F.when(F.col("_c").isNotNull(), F.col("n"))), F.lit(0)).alias(
            "contract_tx_count"
        ),
    )
    return m.select(
        month_label("month_start").alias("month"),
        "tx_count",
        F.col("contract_tx_count").cast("long").alias("contract_tx_count"),
        (F.col("contract_tx_count") / F.col("tx_count")).alias("share"),
    )


def contract_top_by_month(tx: DataFrame, contracts: DataFrame, k: int = 3) -> DataFrame:
    """Per month, the ``k`` distinct contract addresses that received the most value (> 0)."""
    facts = valid_transactions(tx)
    pairs = match_partials(
        facts,
        _contract_addresses(contracts),
        fact_key="to_address",
        dim_key="address",
        fact_keys=["month_start", "to_address"],
        sums=["value"],
        bound_by=contracts.select("address"),
    )
    totals = combine_partials(pairs, ["month_start", "to_address"], sums=["value"]).where(
        F.col("value") > 0
    )
    ranked = top_k_per_group(
        totals, ["month_start"], [F.desc("value"), F.asc("to_address")], k, rank_col="rank"
    )
    return ranked.select(
        month_label("month_start").alias("month"),
        "rank",
        F.col("to_address").alias("address"),
        F.col("value").alias("total_value"),
    )


def token_contract_activity(tx: DataFrame, contracts: DataFrame) -> DataFrame:
    """Monthly calls to ERC-20 contracts: transactions, distinct senders and gas."""
    facts = valid_transactions(tx)
    pairs = match_partials(
        facts,
        _contract_addresses(contracts, F.col("is_erc20")),
        fact_key="to_address",
        dim_key="address",
        fact_keys=["month_start", "from_address"],
        sums=["gas"],
        bound_by=contracts.select("address"),
    )
    per_sender = combine_partials(pairs, ["month_start", "from_address"], sums=["gas"])
    m = per_sender.groupBy("month_start").agg(
        F.sum("n").alias("tx_count"),
        F.count(F.lit(1)).alias("distinct_senders"),
        F.sum("gas").alias("total_gas"),
    )
    return m.select(
        month_label("month_start").alias("month"), "tx_count", "distinct_senders", "total_gas"
    )


def dedupe_contracts(contracts: DataFrame) -> DataFrame:
    """One row per distinct address; rows sharing an address are copies, so any one is kept."""
    return contracts.dropDuplicates(["address"])


def contract_deployments_monthly(contracts: DataFrame, blocks: DataFrame) -> DataFrame:
    """Contracts created per UTC month (by creation block time), with ERC-20/721 counts."""
    created = dedupe_contracts(contracts).select("address", "block_number", "is_erc20", "is_erc721")
    block_times = blocks.select("number", "timestamp").dropDuplicates(["number"])
    joined = created.join(block_times, F.col("block_number") == F.col("number"))
    m = joined.groupBy(month_start_of("timestamp").alias("month_start")).agg(
        F.count(F.lit(1)).alias("contracts"),
        F.count(F.when(F.col("is_erc20"), F.lit(1))).alias("erc20"),
        F.count(F.when(F.col("is_erc721"), F.lit(1))).alias("erc721"),
    )
    return m.select(month_label("month_start").alias("month"), "contracts", "erc20", "erc721")


def contract_activity_shifts(tx: DataFrame, contracts: DataFrame) -> DataFrame:
    """Per contract: the day on which its use changed most, with mean calls a day before and after.

    From the day of its first call to the last day of the table, a contract's running number of calls
    is compared with an even spread of all its calls. The day with the largest difference parts two
    periods of different use. Between two days with calls the difference can only be largest at
    either end, so days without calls need no rows of their own.
    """
    calls = valid_transactions(tx).groupBy("to_address", F.floor(F.col("block_timestamp") / 86400).alias("day")).agg(
        F.count(F.lit(1)).alias("n")
    )
    listed = contracts.select(F.col("address").alias("to_address"))
    calls = calls.join(maybe_broadcast(listed.distinct(), bound_by=listed), "to_address", "left_semi")
    last = valid_transactions(tx).agg(F.max(F.floor(F.col("block_timestamp") / 86400))).scalar()
    own = Window.partitionBy("to_address")
    so_far = own.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    calls = calls.select(
        "to_address", "day", "n", F.min("day").over(own).alias("first"), F.sum("n").over(own).alias("total"),
        F.sum("n").over(so_far).alias("upto"),
    ).withColumn("days", last - F.col("first") + 1)
    ends = F.array(
        F.struct((F.col("day") - F.col("first")).alias("at"), (F.col("upto") - F.col("n")).alias("before")),
        F.struct((F.col("day") - F.col("first") + 1).alias("at"), F.col("upto").alias("before")),
    )
    points = calls.select("to_address", "first", "total", "days", F.inline(ends)).where("at > 0 AND at < days")
    shift = F.abs(F.col("before") * F.col("days") - F.col("total") * F.col("at"))
    largest = F.max(F.struct(shift.alias("shift"), (-F.col("at")).alias("earliest"), "at", "before", "first", "total", "days"))
    best = points.groupBy("to_address").agg(largest.alias("b")).select("to_address", "b.*")
    return best.select(
        F.col("to_address").alias("address"),
        F.date_from_unix_date((F.col("first") + F.col("at")).cast("int")).alias("shift_day"),
        (F.col("before") / F.col("at")).alias("calls_before"),
        ((F.col("total") - F.col("before")) / (F.col("days") - F.col("at"))).alias("calls_after"),
    )


# DuckDB statements of each result over the raw tables, used by the tests.

_VALID_TX = """(SELECT *, strftime(DATE '1970-01-01' + CAST(floor(block_timestamp / 86400) AS INTEGER), '%Y-%m') AS month
  FROM chain_tx WHERE block_timestamp IS NOT NULL)"""

CONTRACT_VALUE_TOTALS_SQL = f"""
SELECT c.address, t.total AS total_value, t.n AS tx_count
FROM (SELECT to_address, sum(value) AS total, count(*) AS n FROM {_VALID_TX} v GROUP BY to_address) t
JOIN chain_contracts c ON t.to_address = c.address
"""

TOP_CONTRACTS_SQL = f"""
SELECT address, CAST(CAST(total_value AS VARCHAR) AS DOUBLE) AS total_value
FROM ({CONTRACT_VALUE_TOTALS_SQL}) x ORDER BY x.total_value DESC, address LIMIT 10
"""

MONTHLY_CONTRACT_GAS_SQL = f"""
SELECT month, sum(gas) AS total_gas, count(*) AS tx_count, sum(gas) / count(*) AS avg_gas
FROM {_VALID_TX} v JOIN chain_contracts c ON v.to_address = c.address GROUP BY month
"""

MONTHLY_CONTRACT_VALUE_SQL = f"""
SELECT month, sum(value) AS total_value, count(*) AS tx_count
FROM {_VALID_TX} v JOIN chain_contracts c ON v.to_address = c.address GROUP BY month
"""

MONTHLY_CONTRACT_SHARE_SQL = f"""
SELECT month, count(*) AS tx_count,
       count(*) FILTER (WHERE to_address IN (SELECT address FROM chain_contracts)) AS contract_tx_count,
       count(*) FILTER (WHERE to_address IN (SELECT address FROM chain_contracts)) / count(*) AS share
FROM {_VALID_TX} v GROUP BY month
"""

CONTRACT_TOP_BY_MONTH_SQL = f"""
WITH t AS (
  SELECT month, to_address AS address, sum(value) AS total_value
  FROM {_VALID_TX} v WHERE to_address IN (SELECT address FROM chain_contracts)
  GROUP BY month, to_address HAVING sum(value) > 0),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY month ORDER BY total_value DESC, address) AS INTEGER) AS rank FROM t)
SELECT month, rank, address, total_value FROM r WHERE rank <= 3
"""

TOKEN_CONTRACT_ACTIVITY_SQL = f"""
SELECT month, count(*) AS tx_count, count(DISTINCT from_address) AS distinct_senders, sum(gas) AS total_gas
FROM {_VALID_TX} v WHERE to_address IN (SELECT address FROM chain_contracts WHERE is_erc20)
GROUP BY month
"""

DEDUPE_CONTRACTS_SQL = """
SELECT DISTINCT * FROM chain_contracts
"""

CONTRACT_DEPLOYMENTS_MONTHLY_SQL = """
WITH c AS (SELECT DISTINCT address, block_number, is_erc20, is_erc721 FROM chain_contracts),
b AS (SELECT number, min(timestamp) AS timestamp FROM chain_blocks GROUP BY number)
SELECT strftime(DATE '1970-01-01' + CAST(floor(b.timestamp / 86400) AS INTEGER), '%Y-%m') AS month,
       count(DISTINCT c.address) AS contracts,
       count(DISTINCT c.address) FILTER (WHERE c.is_erc20) AS erc20,
       count(DISTINCT c.address) FILTER (WHERE c.is_erc721) AS erc721
FROM c JOIN b ON c.block_number = b.number GROUP BY 1
"""

CONTRACT_ACTIVITY_SHIFTS_SQL = """
WITH c AS (SELECT to_address AS address, CAST(floor(block_timestamp / 86400) AS BIGINT) AS day FROM chain_tx
           WHERE block_timestamp IS NOT NULL AND to_address IN (SELECT address FROM chain_contracts)),
e AS (SELECT max(CAST(floor(block_timestamp / 86400) AS BIGINT)) AS last FROM chain_tx),
t AS (SELECT address, min(day) AS first, count(*) AS total, any_value(last) - min(day) + 1 AS days FROM c, e GROUP BY address),
d AS (SELECT address, first, total, days, unnest(range(1, days)) AS pos FROM t),
s AS (SELECT d.address, d.first, d.total, d.days, d.pos, count(*) AS before
      FROM d JOIN c ON c.address = d.address AND c.day < d.first + d.pos GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY address ORDER BY abs(before * days - total * pos) DESC, pos) AS rn FROM s)
SELECT address, DATE '1970-01-01' + CAST(first + pos AS INTEGER) AS shift_day, before / pos AS calls_before,
       (total - before) / (days - pos) AS calls_after
FROM r WHERE rn = 1
"""
