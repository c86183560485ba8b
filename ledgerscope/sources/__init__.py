"""Readers: ledger tables with explicit schemas, raw export lines, saved result documents."""

from ledgerscope.sources.results import read_pair_results
from ledgerscope.sources.object_store import configure_object_store
from ledgerscope.sources.tables import (
    load_dataset,
    read_blocks,
    read_contracts,
    read_export_lines,
    read_receipts,
    read_scams,
    read_table,
    read_transactions,
    table_path,
)

__all__ = [
    "configure_object_store",
    "load_dataset",
    "read_blocks",
    "read_contracts",
    "read_export_lines",
    "read_pair_results",
    "read_receipts",
    "read_scams",
    "read_table",
    "read_transactions",
    "table_path",
]
