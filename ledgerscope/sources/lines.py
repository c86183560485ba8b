"""Raw export lines: validation, typing and quarantine.

An export line is one comma-separated record with no quoting rules, so a quoted comma adds a
field. Every line gets a verdict from :func:`classify_lines`: ``reason`` is null for a line its
parser accepts, otherwise the first check it fails, in this order:

* ``field_count``: not exactly 15 (transactions), 19 (blocks), 6 (contracts) or 8 (scams) fields
* ``bad_time``: a transaction line whose block time (field 11) is not an integer text
* ``bad_size``: a block line whose size (field 12) is not an integer text
* ``bad_amount``: a transaction line whose gas is not an integer text, or whose value or gas
  price is not a whole number in integer or exponent form
* ``unknown_source``: a line from a source this module does not parse

The four parsers keep the accepted lines and :func:`quarantine_bad_lines` keeps the rest, so
every line lands in exactly one output. Header lines fail the time and size checks; contract and
scam headers have the right field count and are kept, as the raw format cannot tell them apart.
All checks are built-in expressions (``split``, ``get``, ``rlike``, ``try_cast``) that never
raise, so a bad line cannot abort a job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType

from ledgerscope import schemas
from ledgerscope.functions import (
    field,
    integer_text_value,
    is_integer_text,
    nullif_empty,
    split_fields,
    whole_amount_value,
)
from ledgerscope.sources.object_store import prepared

REASONS = ("field_count", "bad_time", "bad_size", "bad_amount", "unknown_source")


def read_raw_lines(spark: SparkSession, path: str, source: str, batch_id: int = 0) -> DataFrame:
    """Read a raw export text file into the export-line layout (one row per line).

    ``line_id`` and ``line_no`` are unique increasing ids (file order within each split), and
    ``arrived_at`` is the time of reading.
    """
    raw = spark.read.text(prepared(spark, path))
    return raw.select(
        F.monotonically_increasing_id().alias("line_id"),
        F.lit(source).alias("source"),
        F.lit(batch_id).cast("long").alias("batch_id"),
        F.monotonically_increasing_id().alias("line_no"),
        F.col("value").alias("line"),
        F.current_timestamp().alias("arrived_at"),
    )


def _f(i: int) -> Column:
    return field("fields", i)


def classify_lines(lines: DataFrame) -> DataFrame:
    """Export lines with their split ``fields`` and a ``reason`` (null when accepted).

    The exact amounts of transaction lines are parsed once here (``_value``, ``_gas_price``)
    and reused by the checks and by the transaction parser.
    """
    src = F.col("source")
    tx = src == "transactions"
    split = lines.withColumn("fields", split_fields("line")).withColumn(
        "_value", F.when(tx, whole_amount_value(_f(7)))
    ).withColumn("_gas_price", F.when(tx, whole_amount_value(_f(9))))
    expected = (
        F.when(src == "transactions", F.lit(15))
        .when(src == "blocks", F.lit(19))
        .when(src == "contracts", F.lit(6))
        .when(src == "scams", F.lit(8))
    )
    bad_amount = (
        ~is_integer_text(_f(8)) | F.col("_value").isNull() | F.col("_gas_price").isNull()
    )
    reason = (
        F.when(expected.isNull(), F.lit("unknown_source"))
        .when(F.size("fields") != expected, F.lit("field_count"))
        .when(tx & ~is_integer_text(_f(11)), F.lit("bad_time"))
        .when((src == "blocks") & ~is_integer_text(_f(12)), F.lit("bad_size"))
        .when(tx & bad_amount, F.lit("bad_amount"))
    )
    return split.withColumn("reason", reason)


def _accepted(lines: DataFrame, source: str) -> DataFrame:
    return classify_lines(lines.where(F.col("source") == source)).where(F.col("reason").isNull())


def _typed_fields(fields: list, parsed: dict[str, str] | None = None) -> list[Column]:
    """Typed columns for line fields: text kept (empty -> null), numbers parsed or null.

    ``parsed`` maps a field name to a column that already holds its parsed value.
    """
    parsed = parsed or {}
    cols = []
    for i, f in enumerate(fields):
        raw = _f(i)
        if f.name in parsed:
            col = F.col(parsed[f.name])
        elif isinstance(f.dataType, StringType):
            col = nullif_empty(raw)
        elif isinstance(f.dataType, DecimalType):
            col = whole_amount_value(raw)
        else:
            col = integer_text_value(raw)
        cols.append(col.cast(f.dataType).alias(f.name))
    return cols


def parse_transaction_lines(lines: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Typed transaction rows from the accepted transaction lines, repeats included.

    ``carry`` names columns of the line table (such as ``arrived_at``) to keep at the end.
    """
    ok = _accepted(lines, "transactions")
    fields = schemas.line_columns(schemas.TRANSACTIONS, schemas.LINE_FIELDS["transactions"])
    parsed = {"value": "_value", "gas_price": "_gas_price"}
    return ok.select("line_id", "batch_id", *_typed_fields(fields, parsed), *carry)


def parse_block_lines(lines: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Typed block rows from the accepted block lines, repeats included."""
    ok = _accepted(lines, "blocks")
    fields = schemas.line_columns(schemas.BLOCKS, schemas.LINE_FIELDS["blocks"])
    return ok.select("line_id", "batch_id", *_typed_fields(fields), *carry)


def _flag(text: Column) -> Column:
    return F.when(text == "true", F.lit(True)).when(text == "false", F.lit(False))


def parse_contract_lines(lines: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Typed contract rows from lines with exactly six fields.

    A selector list of two or more entries is written quoted with commas, so such a line has
    more than six fields and is rejected; a single selector becomes a one-element list.
    """
    ok = _accepted(lines, "contracts")
    sighash = _f(2)
    return ok.select(
        "line_id",
        "batch_id",
        _f(0).alias("address"),
        _f(1).alias("bytecode"),
        F.when(sighash != "", F.array(sighash)).alias("function_sighashes"),
        _flag(_f(3)).alias("is_erc20"),
        _flag(_f(4)).alias("is_erc721"),
        integer_text_value(_f(5)).alias("block_number"),
        *carry,
    )


def parse_scam_lines(lines: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Typed scam-report rows from lines with exactly eight fields; header lines get a null id."""
    ok = _accepted(lines, "scams")
    fields = schemas.line_columns(schemas.SCAMS, schemas.LINE_FIELDS["scams"])
    return ok.select("line_id", "batch_id", *_typed_fields(fields), *carry)


def quarantine_bad_lines(lines: DataFrame) -> DataFrame:
    """Every rejected line, with the first reason it fails, for review."""
    bad = classify_lines(lines).where(F.col("reason").isNotNull())
    return bad.select("line_id", "source", "batch_id", "line_no", "reason", "line")


# DuckDB statements of each parser's result over ``export_lines``, used by the tests. Lists are
# 1-based in DuckDB, so field i of a line is f[i + 1].

_WS = "' \\t\\n\\r\\f\\v'"
_INT_RE = r"\s*[+-]?[0-9]+\s*"
_EXP_RE = r"\s*([+-]?)([0-9]*)(?:\.([0-9]*))?[eE]([+-]?[0-9]+)\s*"


def _duck_int(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '{_INT_RE}') THEN TRY_CAST(trim({x}, {_WS}) AS BIGINT) END)"


def _duck_amount(x: str) -> str:
    whole = f"regexp_extract({x}, '^{_EXP_RE}$', 2)"
    frac = f"regexp_extract({x}, '^{_EXP_RE}$', 3)"
    exp = f"TRY_CAST(regexp_extract({x}, '^{_EXP_RE}$', 4) AS INTEGER)"
    frac_digits = f"length(regexp_replace({frac}, '0+$', ''))"
    whole_zeros = f"(length({whole}) - length(regexp_replace({whole}, '0+$', '')))"
    is_whole = (
        f"({frac_digits} <= {exp} OR ({frac_digits} = 0 AND "
        f"({whole_zeros} >= -{exp} OR regexp_full_match({whole}, '0*'))))"
    )
    return (
        f"(CASE WHEN regexp_full_match({x}, '{_INT_RE}') THEN TRY_CAST(trim({x}, {_WS}) AS DECIMAL(38,0)) "
        f"WHEN regexp_full_match({x}, '{_EXP_RE}') AND length({whole}) + length({frac}) > 0 "
        f"AND abs({exp}) <= 100 AND {is_whole} THEN TRY_CAST(trim({x}, {_WS}) AS DECIMAL(38,0)) END)"
    )


def _duck_reason() -> str:
    bad_amount = f"({_duck_int('f[9]')} IS NULL OR {_duck_amount('f[8]')} IS NULL OR {_duck_amount('f[10]')} IS NULL)"
    return (
        "CASE WHEN source NOT IN ('transactions', 'blocks', 'contracts', 'scams') THEN 'unknown_source' "
        "WHEN len(f) <> CASE source WHEN 'transactions' THEN 15 WHEN 'blocks' THEN 19 "
        "WHEN 'contracts' THEN 6 ELSE 8 END THEN 'field_count' "
        f"WHEN source = 'transactions' AND {_duck_int('f[12]')} IS NULL THEN 'bad_time' "
        f"WHEN source = 'blocks' AND {_duck_int('f[13]')} IS NULL THEN 'bad_size' "
        f"WHEN source = 'transactions' AND {bad_amount} THEN 'bad_amount' END"
    )


_DUCK_LINES = f"(SELECT *, string_split(line, ',') AS f FROM export_lines) l"
_DUCK_CLASSIFIED = f"(SELECT *, {_duck_reason()} AS reason FROM {_DUCK_LINES}) c"


def _duck_typed(kinds: str) -> str:
    cols = []
    for i, (name, kind) in enumerate(kinds):
        x = f"f[{i + 1}]"
        if kind == "s":
            cols.append(f"NULLIF({x}, '') AS {name}")
        elif kind == "i":
            cols.append(f"{_duck_int(x)} AS {name}")
        else:
            cols.append(f"{_duck_amount(x)} AS {name}")
    return ", ".join(cols)


_TX_KINDS = [
    ("hash", "s"), ("nonce", "i"), ("block_hash", "s"), ("block_number", "i"), ("transaction_index", "i"),
    ("from_address", "s"), ("to_address", "s"), ("value", "a"), ("gas", "i"), ("gas_price", "a"),
    ("input", "s"), ("block_timestamp", "i"), ("max_fee_per_gas", "i"), ("max_priority_fee_per_gas", "i"),
    ("transaction_type", "i"),
]
_BLOCK_KINDS = [
    ("number", "i"), ("hash", "s"), ("parent_hash", "s"), ("nonce", "s"), ("sha3_uncles", "s"),
    ("logs_bloom", "s"), ("transactions_root", "s"), ("state_root", "s"), ("receipts_root", "s"),
    ("miner", "s"), ("difficulty", "a"), ("total_difficulty", "a"), ("size", "i"), ("extra_data", "s"),
    ("gas_limit", "i"), ("gas_used", "i"), ("timestamp", "i"), ("transaction_count", "i"),
    ("base_fee_per_gas", "i"),
]
_SCAM_KINDS = [
    ("id", "i"), ("name", "s"), ("url", "s"), ("coin", "s"), ("category", "s"), ("subcategory", "s"),
    ("address", "s"), ("status", "s"),
]

PARSE_TRANSACTION_LINES_SQL = (
    f"SELECT line_id, batch_id, {_duck_typed(_TX_KINDS)} FROM {_DUCK_CLASSIFIED} "
    "WHERE source = 'transactions' AND reason IS NULL"
)
PARSE_BLOCK_LINES_SQL = (
    f"SELECT line_id, batch_id, {_duck_typed(_BLOCK_KINDS)} FROM {_DUCK_CLASSIFIED} "
    "WHERE source = 'blocks' AND reason IS NULL"
)
PARSE_SCAM_LINES_SQL = (
    f"SELECT line_id, batch_id, {_duck_typed(_SCAM_KINDS)} FROM {_DUCK_CLASSIFIED} "
    "WHERE source = 'scams' AND reason IS NULL"
)
PARSE_CONTRACT_LINES_SQL = (
    "SELECT line_id, batch_id, f[1] AS address, f[2] AS bytecode, "
    "CASE WHEN f[3] <> '' THEN [f[3]] END AS function_sighashes, "
    "CASE f[4] WHEN 'true' THEN true WHEN 'false' THEN false END AS is_erc20, "
    "CASE f[5] WHEN 'true' THEN true WHEN 'false' THEN false END AS is_erc721, "
    f"{_duck_int('f[6]')} AS block_number "
    f"FROM {_DUCK_CLASSIFIED} WHERE source = 'contracts' AND reason IS NULL"
)
QUARANTINE_BAD_LINES_SQL = (
    f"SELECT line_id, source, batch_id, line_no, reason, line FROM {_DUCK_CLASSIFIED} WHERE reason IS NOT NULL"
)
