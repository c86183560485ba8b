"""Table readers.

Each ledger table lives under one storage root as ``<root>/<table>.parquet`` (a file or a folder
of part files). Tables are read with their declared schema, never inferred, so a reader prunes
to the columns a query selects and pushes filters into the Parquet scan.

The root may be any Hadoop URI: a local path, ``hdfs://`` or ``s3a://``. Paths on an object
store are set up from configuration (see :mod:`ledgerscope.sources.object_store`).

A root may also hold the raw text exports, ``<root>/<table>.csv``. The session setting
``ledgerscope.input.format`` chooses between the formats for all jobs. Of text files, valid lines
become rows; ``export_lines`` then stands for all lines of the four files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscope import schemas
from ledgerscope.session import INPUT_FORMAT_KEY
from ledgerscope.sources.lines import read_raw_lines
from ledgerscope.sources.object_store import prepared
from ledgerscope.sources.raw import PARSERS, read_raw_table

FORMATS = ("parquet", "orc", "json", "csv")


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    """Location of table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.{fmt}"


def read_table(spark: SparkSession, root: str, name: str, fmt: str | None = None) -> DataFrame:
    """Read one ledger table with its explicit schema, in the session's input format unless ``fmt`` is given."""
    fmt = fmt or spark.conf.get(INPUT_FORMAT_KEY, "parquet")
    if fmt not in FORMATS:
        raise ValueError(f"unsupported format {fmt!r}; expected one of {FORMATS}")
    if fmt == "csv":
        return _read_text(spark, root, name)
    schema = schemas.TABLES[name]
    return spark.read.schema(schema).format(fmt).load(prepared(spark, table_path(root, name, fmt)))


def _read_text(spark: SparkSession, root: str, name: str) -> DataFrame:
    sources = {table: source for source, (_, table) in PARSERS.items()}
    if name in sources:
        return read_raw_table(spark, table_path(root, name, "csv"), sources[name])
    if name != "export_lines":
        raise ValueError(f"{name} has no text export")
    out = None
    for number, (table, source) in enumerate(sources.items()):
        lines = read_raw_lines(spark, table_path(root, table, "csv"), source, number)
        lines = lines.withColumn("line_id", F.col("line_id") * len(sources) + number)  # unique over all files
        out = lines if out is None else out.unionByName(lines)
    return out


def read_transactions(spark: SparkSession, root: str, fmt: str | None = None) -> DataFrame:
    return read_table(spark, root, "chain_tx", fmt)


def read_receipts(spark: SparkSession, root: str, fmt: str | None = None) -> DataFrame:
    return read_table(spark, root, "chain_receipts", fmt)


def read_blocks(spark: SparkSession, root: str, fmt: str | None = None) -> DataFrame:
    return read_table(spark, root, "chain_blocks", fmt)


def read_contracts(spark: SparkSession, root: str, fmt: str | None = None) -> DataFrame:
    return read_table(spark, root, "chain_contracts", fmt)


def read_scams(spark: SparkSession, root: str, fmt: str | None = None) -> DataFrame:
    return read_table(spark, root, "scam_reports", fmt)


def read_export_lines(spark: SparkSession, root: str, fmt: str | None = None) -> DataFrame:
    return read_table(spark, root, "export_lines", fmt)


def load_dataset(spark: SparkSession, root: str, fmt: str | None = None) -> dict[str, DataFrame]:
    """The four ledger tables under one root, keyed by table name."""
    return {
        name: read_table(spark, root, name, fmt)
        for name in ("chain_tx", "chain_blocks", "chain_contracts", "scam_reports")
    }
