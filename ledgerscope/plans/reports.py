"""Report jobs: compute an analysis, write it into a per-run folder, return it.

Each report computes its result once  and writes each part as
its own folder under ``<output root>/<run id>/``. ``layout='records'`` writes JSON Lines with
named columns; ``layout='pairs'`` writes the positional ``[[key, number], ...]`` document of
keyed series, which only suits results bounded by design (one row per month).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerscope.functions import positional_json
from ledgerscope.plans import miners as M
from ledgerscope.plans import scams as S
from ledgerscope.plans import shared as SH
from ledgerscope.plans.contracts import ranked_top_contracts
from ledgerscope.plans.monthly import monthly_activity
from ledgerscope.session import checkpoint_dir
from ledgerscope.sinks.results import (
    new_run_id,
    read_result,
    result_folder,
    write_pair_document,
    write_result,
    write_results,
)
from ledgerscope.sinks import storage
from ledgerscope.sinks.versioned import write_partitioned_once
from ledgerscope.sources.lines import quarantine_bad_lines
from ledgerscope.sources.raw import typed_table


#: Columns that hold the main figure of a core result.
MEASURES = ("avg_value", "total_value", "total_size", "total_gas_price", "total_gas", "scaled_value")


def _write(df: DataFrame, root: str, run_id: str, name: str, layout: str, key=None, number=None):
    if layout == "records":
        return write_result(df, root, run_id, name)
    if layout == "pairs":
        folder = result_folder(root, run_id, name)
        if not storage.is_committed(df.sparkSession, folder):
            write_pair_document(df, key, number, folder)
        return folder
    raise ValueError(f"unknown layout {layout!r}")


def _computed(result: DataFrame) -> DataFrame:
    """A small result as stored in the checkpoint folder, so that it is worked out once and held in no memory."""
    checkpoint_dir(result.sparkSession)
    return result.checkpoint()


def monthly_activity_report(
    tx: DataFrame, root: str, run_id: str | None = None, layout: str = "records"
) -> DataFrame:
    """Monthly count and mean value; writes ``monthly_tx_count`` and ``monthly_avg_value``."""
    run_id = run_id or new_run_id()
    result = _computed(monthly_activity(tx))
    _write(result.select("month", "tx_count"), root, run_id, "monthly_tx_count", layout, "month", "tx_count")
    _write(result.select("month", "avg_value"), root, run_id, "monthly_avg_value", layout, "month", "avg_value")
    return result


def top_contracts_report(
    tx: DataFrame, contracts: DataFrame, root: str, run_id: str | None = None
) -> DataFrame:
    """The ten contract rows with the most value, ranked; writes ``top_contracts``."""
    result = _computed(ranked_top_contracts(tx, contracts))
    write_result(result, root, run_id or new_run_id(), "top_contracts")
    return result


def top_miners_report(blocks: DataFrame, root: str, run_id: str | None = None) -> DataFrame:
    """The ten miners with the most block bytes, ranked; writes ``top_miners``."""
    result = _computed(M.ranked_top_miners(blocks))
    write_result(result, root, run_id or new_run_id(), "top_miners")
    return result


def _shared_totals(tx: DataFrame) -> DataFrame:
    """Receiver-month totals, checkpointed so several results read the transactions once."""
    checkpoint_dir(tx.sparkSession)
    return SH.receiver_month_totals(tx).checkpoint(eager=True)


def gas_trends_report(
    tx: DataFrame, contracts: DataFrame, root: str, run_id: str | None = None
) -> DataFrame:
    """Monthly gas price sums and contract gas sums; writes both, returns them side by side."""
    run_id = run_id or new_run_id()
    totals = _shared_totals(tx)
    price = _computed(SH.monthly_gas_price(totals))
    gas = _computed(SH.monthly_contract_gas(totals, contracts))
    write_result(price, root, run_id, "monthly_gas_price")
    write_result(gas, root, run_id, "monthly_contract_gas")
    contract = gas.select(
        "month",
        F.col("total_gas").alias("contract_gas"),
        F.col("tx_count").alias("contract_tx_count"),
        F.col("avg_gas").alias("avg_contract_gas"),
    )
    return price.join(contract, "month", "left")


def scam_flows_report(
    tx: DataFrame, scams: DataFrame, root: str, run_id: str | None = None, scale: float = S.SCALE
) -> DataFrame:
    """Scaled value and count per (month, category); also writes the per-report totals.

    Both results come from the same receiver-month totals joined to the report rows.
    """
    run_id = run_id or new_run_id()
    matches = _computed(SH.scam_matches(_shared_totals(tx), scams))
    monthly = SH.monthly_scam_value(matches, scale)
    write_result(monthly, root, run_id, "monthly_scam_value")
    write_result(SH.scam_totals(matches, scale), root, run_id, "scam_totals")
    return monthly


def positional_shapes() -> dict:
    """Positional layout of each core result: key first, then the value or a nested array."""
    return {
        "monthly_tx_count": positional_json("month", "tx_count"),
        "monthly_avg_value": positional_json("month", "avg_value"),
        "top_contracts": positional_json("address", ["total_value", F.lit("contract")]),
        "top_miners": positional_json("miner", "total_size"),
        "monthly_gas_price": positional_json("month", ["total_gas_price", "tx_count"]),
        "monthly_contract_gas": positional_json("month", ["total_gas", "tx_count"]),
        "monthly_scam_value": positional_json("month", ["category", "scaled_value", "tx_count"]),
        "scam_totals": positional_json(F.col("scam_id").cast("string"), ["scaled_value", "tx_count"]),
    }


def write_run_results(
    tx: DataFrame,
    blocks: DataFrame,
    contracts: DataFrame,
    scams: DataFrame,
    root: str,
    run_id: str | None = None,
    layout: str = "records",
) -> DataFrame:
    """Compute the eight ledger analyses and write each under ``<root>/<run id>/<name>``.

    The transactions are read once: seven results derive from the checkpointed receiver-month
    totals, the miners result from the blocks. Returns one row per result with the number of
    records written (read back from storage).
    """
    results = _core_results(tx, blocks, contracts, scams)
    shapes = positional_shapes() if layout == "positional" else None
    _, written = write_results(results, root, run_id, layout, shapes)
    spark = tx.sparkSession
    return spark.createDataFrame(written, "result_name string, rows bigint")


def _core_results(tx: DataFrame, blocks: DataFrame, contracts: DataFrame, scams: DataFrame) -> dict[str, DataFrame]:
    """The eight core analyses by name; the transactions are read once."""
    totals = _shared_totals(tx)
    matches = SH.scam_matches(totals, scams)
    return {
        "monthly_tx_count": SH.monthly_tx_count(totals),
        "monthly_avg_value": SH.monthly_avg_value(totals),
        "top_contracts": SH.top_contracts(totals, contracts),
        "top_miners": M.top_miners(blocks),
        "monthly_gas_price": SH.monthly_gas_price(totals),
        "monthly_contract_gas": SH.monthly_contract_gas(totals, contracts),
        "monthly_scam_value": SH.monthly_scam_value(matches),
        "scam_totals": SH.scam_totals(matches),
    }


def export_text_run(lines: DataFrame, root: str, run_id: str | None = None) -> DataFrame:
    """The eight core analyses over raw export lines, with no tables loaded before.

    Writes each result and the rejected lines (``rejected_lines``, with reasons) under
    ``<root>/<run id>``. Returns all results in one long table: ``month`` and ``item`` (address, miner,
    category or report id) say what a row is about; ``measure`` and ``tx_count`` are its figures.
    """
    run_id = run_id or new_run_id()
    rejected = result_folder(root, run_id, "rejected_lines")
    write_partitioned_once(quarantine_bad_lines(lines), rejected, "source", "batch_id")
    tables = [typed_table(lines, source) for source in ("transactions", "blocks", "contracts", "scams")]
    results = _core_results(*tables)
    write_results(results, root, run_id)
    out = None
    for name, result in results.items():
        stored = read_result(lines.sparkSession, result_folder(root, run_id, name), result)
        part = stored.select(
            F.lit(name).alias("result_name"),
            _first_of(stored, ("month",), "string").alias("month"),
            _first_of(stored, ("address", "miner", "category", "scam_id"), "string").alias("item"),
            _first_of(stored, MEASURES, "double").alias("measure"),
            _first_of(stored, ("tx_count",), "bigint").alias("tx_count"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def _first_of(df: DataFrame, names: tuple[str, ...], kind: str) -> Column:
    """The first column of ``names`` that ``df`` has, or null."""
    return next((F.col(n) for n in names if n in df.columns), F.lit(None)).cast(kind)


# DuckDB statements of each result over the raw tables, used by the tests.

_VALID = """(SELECT *, strftime(DATE '1970-01-01' + CAST(floor(block_timestamp / 86400) AS INTEGER), '%Y-%m') AS month
  FROM chain_tx WHERE block_timestamp IS NOT NULL)"""

MONTHLY_ACTIVITY_REPORT_SQL = f"""
SELECT month, count(*) AS tx_count, CAST(CAST(sum(value) AS VARCHAR) AS DOUBLE) / count(*) AS avg_value
FROM {_VALID} v GROUP BY month
"""

TOP_CONTRACTS_REPORT_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total DESC, address) AS INTEGER) AS rank, address,
       CAST(CAST(total AS VARCHAR) AS DOUBLE) AS total_value
FROM (SELECT to_address, sum(value) AS total FROM {_VALID} v GROUP BY to_address) t
JOIN chain_contracts c ON t.to_address = c.address
ORDER BY total DESC, address LIMIT 10
"""

TOP_MINERS_REPORT_SQL = """
SELECT CAST(row_number() OVER (ORDER BY sum(size) DESC, miner) AS INTEGER) AS rank, miner, sum(size) AS total_size
FROM chain_blocks WHERE size IS NOT NULL GROUP BY miner ORDER BY total_size DESC, miner LIMIT 10
"""

GAS_TRENDS_REPORT_SQL = f"""
WITH p AS (SELECT month, CAST(CAST(sum(gas_price) AS VARCHAR) AS DOUBLE) AS total_gas_price, count(*) AS tx_count
           FROM {_VALID} v GROUP BY month),
g AS (SELECT month, sum(gas) AS contract_gas, count(*) AS contract_tx_count
      FROM {_VALID} v JOIN chain_contracts c ON v.to_address = c.address GROUP BY month)
SELECT p.month, total_gas_price, tx_count, total_gas_price / tx_count AS avg_gas_price,
       contract_gas, contract_tx_count, contract_gas / contract_tx_count AS avg_contract_gas
FROM p LEFT JOIN g ON p.month = g.month
"""

SCAM_FLOWS_REPORT_SQL = f"""
SELECT month, category, CAST(CAST(sum(value) AS VARCHAR) AS DOUBLE) / 1e20 AS scaled_value, count(*) AS tx_count
FROM {_VALID} v JOIN scam_reports s ON v.to_address = s.address GROUP BY month, category
"""

WRITE_RUN_RESULTS_SQL = f"""
SELECT 'monthly_tx_count' AS result_name, count(DISTINCT month) AS rows FROM {_VALID} v
UNION ALL SELECT 'monthly_avg_value', count(DISTINCT month) FROM {_VALID} v
UNION ALL SELECT 'top_contracts', least(10, count(*)) FROM (SELECT DISTINCT to_address FROM {_VALID} v) t
  JOIN chain_contracts c ON t.to_address = c.address
UNION ALL SELECT 'top_miners', least(10, count(DISTINCT miner)) FROM chain_blocks WHERE size IS NOT NULL
UNION ALL SELECT 'monthly_gas_price', count(DISTINCT month) FROM {_VALID} v
UNION ALL SELECT 'monthly_contract_gas', count(DISTINCT month) FROM {_VALID} v
  JOIN chain_contracts c ON v.to_address = c.address
UNION ALL SELECT 'monthly_scam_value', count(DISTINCT (month, category)) FROM {_VALID} v
  JOIN scam_reports s ON v.to_address = s.address
UNION ALL SELECT 'scam_totals', count(DISTINCT id) FROM {_VALID} v JOIN scam_reports s ON v.to_address = s.address
"""
