"""Shared fixtures: one local Spark session and DuckDB views over the same tables.

The folder holding the sf0.001 / sf0.01 / sf0.1 table sets comes from ``TEST_DATA_DIR``.
"""

from __future__ import annotations

import os
import sys
import tempfile
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

TABLES = ("chain_tx", "chain_receipts", "chain_blocks", "chain_contracts", "scam_reports", "export_lines")


def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    scratch = tempfile.mkdtemp(prefix="ledgerscope-test-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("ledgerscope-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        # A non-UTC session zone: results must not depend on it.
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.local.dir", os.path.join(scratch, "local"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def scratch_dir():
    return Path(tempfile.mkdtemp(prefix="ledgerscope-out-"))


def duck_for(root: Path):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root / (t + '.parquet')}')")
    return con


@pytest.fixture(scope="session")
def sf001() -> Path:
    return data_dir() / "sf0.01"


@pytest.fixture(scope="session")
def odd() -> Path:
    return data_dir() / "odd"
