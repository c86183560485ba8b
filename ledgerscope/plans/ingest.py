"""Ingest of raw export lines: typed rows, quarantine, and keyed merges into the tables.

The merge functions are pure DataFrame transformations; :func:`apply_batch` runs one as a job
that commits the merged table as a new version (see :mod:`ledgerscope.sinks.versioned`) and
writes the rejected lines of the batch to a quarantine table, so a failure at any point leaves
the current table untouched and the job can simply be run again.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscope import schemas
from ledgerscope.operators.merge import first_per_key, latest_per_key, upsert
from ledgerscope.operators.joins import maybe_broadcast
from ledgerscope.session import checkpoint_dir
from ledgerscope.sinks import versioned
from ledgerscope.sources import lines as L

ARRIVAL_ORDER = ("arrived_at", "line_id")


def merge_transaction_batch(stored: DataFrame, lines: DataFrame) -> DataFrame:
    """Upsert the valid transaction lines into the transaction table by hash.

    Per hash the latest-arrived line wins (then the largest line id); its ``load_time`` is its
    arrival time. All stored rows with that hash are replaced.
    """
    return upsert(stored, _arrived_transactions(lines), ["hash"], ARRIVAL_ORDER)


def _arrived_transactions(lines: DataFrame) -> DataFrame:
    return L.parse_transaction_lines(lines, carry=["arrived_at"]).withColumn("load_time", F.col("arrived_at"))


def new_transactions(lines: DataFrame) -> DataFrame:
    """The rows that :func:`merge_transaction_batch` puts in place of all stored ones with their hash."""
    return latest_per_key(_arrived_transactions(lines), ["hash"], ARRIVAL_ORDER)


def merge_block_batch(stored: DataFrame, lines: DataFrame) -> DataFrame:
    """Upsert the valid block lines into the block table by block number."""
    parsed = L.parse_block_lines(lines, carry=["arrived_at"]).withColumn(
        "load_time", F.col("arrived_at")
    )
    return upsert(stored, parsed, ["number"], ARRIVAL_ORDER)


def merge_contract_batch(stored: DataFrame, lines: DataFrame) -> DataFrame:
    """Upsert the valid contract lines (with a block number) into the contract table by address."""
    parsed = L.parse_contract_lines(lines, carry=["arrived_at"]).where(F.col("block_number").isNotNull())
    return upsert(stored, parsed, ["address"], ARRIVAL_ORDER)


def merge_scam_batch(stored: DataFrame, lines: DataFrame) -> DataFrame:
    """Upsert the valid scam lines (with an id) into the report table by (id, address); an empty address is one."""
    parsed = L.parse_scam_lines(lines, carry=["arrived_at"]).where(F.col("id").isNotNull())
    return upsert(stored, parsed, ["id", "address"], ARRIVAL_ORDER, nullable=["address"])


def dedupe_transactions(tx: DataFrame) -> DataFrame:
    """One row per hash: latest ``load_time``, then largest ``block_number``, then the other
    columns in table order ascending with nulls first.

    Few hashes repeat. They are found first, on the hashes alone, and only their rows go through the
    ordered choice. The others are not shuffled as long as the repeated hashes can be broadcast, and
    then carry only the columns that the caller uses.
    """
    others = [c for c in schemas.TRANSACTIONS.fieldNames() if c not in ("hash", "load_time", "block_number")]
    order = [-F.unix_micros("load_time"), -F.col("block_number"), *[F.col(c) for c in others]]
    keyed = tx.where(F.col("hash").isNotNull())
    checkpoint_dir(tx.sparkSession)
    copies = keyed.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    repeats = maybe_broadcast(copies.select("hash").checkpoint())
    single = keyed.join(repeats, "hash", "left_anti").select(*tx.columns)
    repeated = keyed.join(repeats, "hash", "left_semi").select(*tx.columns)
    # Rows without a hash form one group of their own (row groups without nulls are skipped).
    unkeyed = tx.where(F.col("hash").isNull())
    return (
        single.unionByName(first_per_key(repeated, ["hash"], order))
        .unionByName(first_per_key(unkeyed, ["hash"], order))
    )


MERGES: dict[str, tuple[str, Callable[[DataFrame, DataFrame], DataFrame]]] = {
    "transactions": ("chain_tx", merge_transaction_batch),
    "blocks": ("chain_blocks", merge_block_batch),
    "contracts": ("chain_contracts", merge_contract_batch),
    "scams": ("scam_reports", merge_scam_batch),
}


#: Per source: its parser, and the fields that a line can't be merged without.
NEEDED = {
    "transactions": (L.parse_transaction_lines, ["hash"]),
    "blocks": (L.parse_block_lines, ["number"]),
    "contracts": (L.parse_contract_lines, ["address", "block_number"]),
    "scams": (L.parse_scam_lines, ["id"]),
}


def unkeyed_lines(lines: DataFrame, source: str, also: Sequence[str] = ()) -> DataFrame:
    """Valid lines of ``source`` that no merge takes in, since a key (or a field of ``also``) is missing.

    They have the columns of rejected lines, with ``missing_key`` as their reason.
    """
    parse, needed = NEEDED[source]
    missing = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in [*needed, *also]])
    parsed = parse(lines, carry=["source", "line_no", "line"]).where(missing)
    return parsed.select("line_id", "source", "batch_id", "line_no", F.lit("missing_key").alias("reason"), "line")


def apply_batch(
    spark: SparkSession,
    table_root: str,
    lines: DataFrame,
    source: str,
    quarantine_root: str,
    initial: str | None = None,
) -> str:
    """Merge one batch of export lines of ``source`` into its versioned table.

    Writes the batch's rejected lines, and valid ones without a key, under ``quarantine_root`` (partitioned by source and batch id, so a
    rerun rewrites the same partitions), then commits the merged table as a new version of
    ``<table_root>/<table>``; before the first version the stored table is read from
    ``initial`` (a Parquet path), if given. Returns the committed version's path. A failure at
    any point leaves the current version untouched, so the job can simply be run again. A table
    takes one writer at a time: of two merges at once, the later commit would drop the other's.
    """
    table, merge = MERGES[source]
    batch = lines.where(F.col("source") == source)
    bad = L.quarantine_bad_lines(batch)
    versioned.write_partitioned_once(bad.unionByName(unkeyed_lines(batch, source)), quarantine_root, "source", "batch_id")
    target = f"{table_root.rstrip('/')}/{table}"
    stored = versioned.read_current(spark, target, schemas.TABLES[table], initial)
    merged = merge(stored, batch)
    return versioned.commit_version(merged, target)


def ledger_table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows read and rows the analyses can use, per ledger table.

    Usable rows are transactions with a block time, blocks with a size, and every contract and
    scam-report row. Each table is counted by one aggregation over a pruned scan.
    """
    usable = {
        "chain_tx": F.col("block_timestamp").isNotNull(),
        "chain_blocks": F.col("size").isNotNull(),
    }
    parts = []
    for name in ("chain_tx", "chain_blocks", "chain_contracts", "scam_reports"):
        ok = usable.get(name, F.lit(True))
        parts.append(
            tables[name].agg(
                F.lit(name).alias("table_name"),
                F.count(F.lit(1)).alias("rows"),
                F.count(F.when(ok, F.lit(1))).alias("valid_rows"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# DuckDB statements of each result over the raw tables, used by the tests.

LOAD_LEDGER_TABLES_SQL = """
SELECT 'chain_tx' AS table_name, count(*) AS rows, count(block_timestamp) AS valid_rows FROM chain_tx
UNION ALL SELECT 'chain_blocks', count(*), count(size) FROM chain_blocks
UNION ALL SELECT 'chain_contracts', count(*), count(*) FROM chain_contracts
UNION ALL SELECT 'scam_reports', count(*), count(*) FROM scam_reports
"""

DEDUPE_TRANSACTIONS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY hash
    ORDER BY load_time DESC, block_number DESC, nonce ASC NULLS FIRST, block_hash ASC NULLS FIRST,
             transaction_index ASC NULLS FIRST, from_address ASC NULLS FIRST, to_address ASC NULLS FIRST,
             value ASC NULLS FIRST, gas ASC NULLS FIRST, gas_price ASC NULLS FIRST, input ASC NULLS FIRST,
             block_timestamp ASC NULLS FIRST, max_fee_per_gas ASC NULLS FIRST,
             max_priority_fee_per_gas ASC NULLS FIRST, transaction_type ASC NULLS FIRST) AS rn
  FROM chain_tx) t
WHERE rn = 1
"""


def _merge_sql(source: str, table: str, keys: list[str], extra_filter: str, with_load_time: bool) -> str:
    from ledgerscope.sources import lines as LN

    parsed = {
        "transactions": LN.PARSE_TRANSACTION_LINES_SQL,
        "blocks": LN.PARSE_BLOCK_LINES_SQL,
        "contracts": LN.PARSE_CONTRACT_LINES_SQL,
        "scams": LN.PARSE_SCAM_LINES_SQL,
    }[source]
    columns = [c for c in schemas.TABLES[table].fieldNames() if c != "load_time"]
    key_ok = " AND ".join(f"{k} IS NOT NULL" for k in keys)
    key_tuple = ", ".join(keys)
    load = ", arrived_at AS load_time" if with_load_time else ""
    return f"""
WITH p AS (SELECT q.*, e.arrived_at FROM ({parsed}) q JOIN export_lines e USING (line_id)
           WHERE {key_ok}{extra_filter}),
w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {key_tuple} ORDER BY arrived_at DESC, line_id DESC) AS rn
                     FROM p) t WHERE rn = 1)
SELECT s.* FROM {table} s WHERE NOT EXISTS (SELECT 1 FROM w WHERE {' AND '.join(f'w.{k} = s.{k}' for k in keys)})
UNION ALL
SELECT {', '.join(columns)}{load} FROM w
"""


MERGE_TRANSACTION_BATCH_SQL = _merge_sql("transactions", "chain_tx", ["hash"], "", True)
MERGE_BLOCK_BATCH_SQL = _merge_sql("blocks", "chain_blocks", ["number"], "", True)
MERGE_CONTRACT_BATCH_SQL = _merge_sql("contracts", "chain_contracts", ["address"], " AND block_number IS NOT NULL", False)
MERGE_SCAM_BATCH_SQL = _merge_sql("scams", "scam_reports", ["id", "address"], "", False)
