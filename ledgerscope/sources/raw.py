"""Raw comma-separated export files read straight into typed ledger tables.

``spark.read.text`` yields one row per line; the line rules of :mod:`ledgerscope.sources.lines`
keep the valid lines and type their fields, so the result has the table's columns and feeds
every analysis. Rejected lines are available from :func:`raw_quarantine`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscope import schemas
from ledgerscope.sources import lines as L

PARSERS = {
    "transactions": (L.parse_transaction_lines, "chain_tx"),
    "blocks": (L.parse_block_lines, "chain_blocks"),
    "contracts": (L.parse_contract_lines, "chain_contracts"),
    "scams": (L.parse_scam_lines, "scam_reports"),
}


def read_raw_table(spark: SparkSession, path: str, source: str, batch_id: int = 0) -> DataFrame:
    """Valid lines of a raw export file of ``source`` as a typed table.

    ``load_time`` (transactions, blocks) is the time the file was read.
    """
    return typed_table(L.read_raw_lines(spark, path, source, batch_id), source)


def typed_table(lines: DataFrame, source: str) -> DataFrame:
    """Valid export lines of ``source`` with the columns of the table they belong to."""
    parse, table = PARSERS[source]
    parsed = parse(lines, carry=["arrived_at"])
    out = []
    for f in schemas.TABLES[table].fields:
        if f.name == "load_time":
            out.append(F.col("arrived_at").alias("load_time"))
        else:
            out.append(F.col(f.name).cast(f.dataType))
    return parsed.select(*out)


def raw_quarantine(spark: SparkSession, path: str, source: str, batch_id: int = 0) -> DataFrame:
    """Rejected lines of a raw export file with the first reason each fails."""
    return L.quarantine_bad_lines(L.read_raw_lines(spark, path, source, batch_id))


def load_raw_dataset(spark: SparkSession, paths: dict[str, str]) -> dict[str, DataFrame]:
    """Typed tables from raw files keyed by source (transactions, blocks, contracts, scams)."""
    return {PARSERS[s][1]: read_raw_table(spark, p, s) for s, p in paths.items()}
