"""Column profiles, token payments, chains of links, and the ledger's upkeep from export files."""

from __future__ import annotations

import pytest

from ledgerscope.operators.graph import chain_ends
from ledgerscope.plans import ledger
from ledgerscope.plans.profile import ledger_profile, profile_table
from ledgerscope.plans.tokens import hex_amount, token_transfers
from ledgerscope.sinks import versioned
from ledgerscope.sources import load_dataset, read_export_lines, read_receipts, read_transactions
from tests.conftest import data_dir, duck_for


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_profile_against_exact_counts(spark, tables):
    root = data_dir() / tables
    frames = load_dataset(spark, str(root)) | {"chain_receipts": read_receipts(spark, str(root))}
    db, found = duck_for(root), ledger_profile(frames).collect()
    assert {(r.table_name, r.column_name) for r in found} == {(n, c) for n, f in frames.items() for c in f.columns}
    for r in found:
        kind = dict(frames[r.table_name].dtypes)[r.column_name]
        size = {"string": f"strlen({r.column_name})", "array<string>": f"strlen(array_to_string({r.column_name}, ''))"}.get(kind)
        total = f"coalesce(sum({size}), 0)" if size else "NULL"
        rows, filled, distinct, text = db.execute(
            f"SELECT count(*), count({r.column_name}), count(DISTINCT {r.column_name}), {total} FROM {r.table_name}"
        ).fetchone()
        assert (r.rows, r.nulls, r.text_bytes) == (rows, rows - filled, text)
        assert abs(r.distinct_values - distinct) <= max(1, 0.05 * distinct)


def test_profile_of_odd_values(spark):
    rows = spark.createDataFrame(
        [("", ["a", None]), ("", [None, "a"]), (None, []), ("é", None)], "text string, list array<string>"
    )
    assert [tuple(r)[2:] for r in profile_table(rows, "t").collect()] == [(4, 1, 2, 2), (4, 1, 3, 2)]
    assert [tuple(r)[2:] for r in profile_table(rows.limit(0), "t").collect()] == [(0, 0, 0, 0)] * 2


def test_hex_amounts(spark):
    numbers = [0, 1, 2**64 - 1, 2**64, 10**38 - 1, 10**38, 2**127, 2**128 - 1, 2**128, 2**256 - 1]
    rows = spark.createDataFrame([(str(i), f"{n:064x}") for i, n in enumerate(numbers)], "i string, digits string")
    got = {int(r.i): r.n for r in rows.select("i", hex_amount(rows.digits).alias("n")).collect()}
    assert [got[i] for i in range(len(numbers))] == [n if n < 10**38 else None for n in numbers]


def test_token_transfers(spark):
    """Made-up calls: only complete transfers to a listed token that didn't fail count."""
    word = "0" * 24 + "AB" * 20 + f"{5:064x}"
    calls = {
        "paid": ("token", "0xa9059cbb" + word + "zz"), "failed": ("token", "0xa9059cbb" + word), "short": ("token", "0xa9059cbb" + word[:-1]),
        "other call": ("token", "0x095ea7b3" + word), "no token": ("shop", "0xa9059cbb" + word), "no receiver": (None, "0xa9059cbb" + word),
    }
    tx = read_transactions(spark, str(data_dir() / "sf0.001"))
    values = spark.createDataFrame([(h, to, data) for h, (to, data) in calls.items()], "hash string, to_address string, input string")
    made = values.selectExpr(*[
        c if c in values.columns else f"CAST({7 if c == 'block_timestamp' else 'NULL'} AS {t}) AS {c}" for c, t in tx.dtypes
    ])
    contracts = spark.createDataFrame([("token", True), ("token", True), ("shop", False)], "address string, is_erc20 boolean")
    receipts = spark.createDataFrame([("failed", 0), ("paid", 1), ("paid", None)], "transaction_hash string, status long")
    found = token_transfers(made, contracts, receipts).collect()
    assert [tuple(r) for r in found] == [("paid", 7, "token", None, "0x" + "ab" * 20, 5)]


def test_chain_ends(spark):
    """A chain of 100 nodes, and 50 nodes that all point to its middle."""
    links = [(i, i - 1, i > 1) for i in range(1, 101)] + [(1000 + i, 50, True) for i in range(50)]
    found = chain_ends(spark.createDataFrame(links, "node long, next long, open boolean")).collect()
    assert {tuple(r) for r in found} == {(i, 0, i) for i in range(1, 101)} | {(1000 + i, 0, 51) for i in range(50)}


def test_ingest_settles_and_replaces_all_tables_or_none(spark, tmp_path, monkeypatch):
    root, folder, bad = str(data_dir() / "sf0.01"), str(tmp_path / "ledger"), str(tmp_path / "bad")
    tables, lines = load_dataset(spark, root), read_export_lines(spark, root)
    first = {r.source: r for r in ledger.ingest_files(tables, lines, folder, bad).collect()}
    kept = {(r.source, r.missing): r["count"] for r in spark.read.parquet(bad).selectExpr("source", "reason = 'missing_key' AS missing").groupBy("source", "missing").count().collect()}
    assert all((kept.get((s, False), 0), kept.get((s, True), 0)) == (r.rejected, r.unkeyed) for s, r in first.items())
    version = versioned.current_version(spark, folder)

    def stopped(*_):
        raise OSError("stopped")

    with monkeypatch.context() as m:
        m.setattr(versioned.storage, "mark_committed", stopped)
        with pytest.raises(OSError):
            ledger.ingest_files(tables, lines, folder, bad)
    assert versioned.current_version(spark, folder) == version
    for r in ledger.ingest_files(tables, lines, folder, bad).collect():
        assert (r.added, r.replaced, r.table_rows) == (0, first[r.source].added + first[r.source].replaced, first[r.source].table_rows)
