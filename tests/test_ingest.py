"""Merges, dedupe and versioned commits against pandas brute force and their laws."""

from __future__ import annotations

from collections import Counter

import pandas as pd
import pytest

from ledgerscope import jobs, schemas
from ledgerscope.plans import ingest as I
from ledgerscope.sinks import versioned
from ledgerscope.sources import read_export_lines, read_transactions
from tests import line_rules as R
from tests.compare import rows_of
from tests.conftest import data_dir

KEYS = {
    "transactions": (["hash"], "chain_tx", jobs.merge_transaction_batch),
    "blocks": (["number"], "chain_blocks", jobs.merge_block_batch),
    "contracts": (["address"], "chain_contracts", jobs.merge_contract_batch),
    "scams": (["id", "address"], "scam_reports", jobs.merge_scam_batch),
}


def _norm(v):
    if isinstance(v, pd.Timestamp):
        return v.tz_convert(None).to_pydatetime() if v.tzinfo else v.to_pydatetime()
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return tuple(v.tolist())
    if v is None or (isinstance(v, float) and v != v):
        return None
    if isinstance(v, float) and v.is_integer():
        return int(v)
    return v


def _expected_merge(tables: str, source: str):
    keys, table, _ = KEYS[source]
    stored = pd.read_parquet(data_dir() / tables / f"{table}.parquet")
    lines = pd.read_parquet(data_dir() / tables / "export_lines.parquet")
    lines = lines[lines.source == source]
    cols = list(schemas.TABLES[table].fieldNames())
    n_line = schemas.LINE_FIELDS[source]
    winners = {}
    for lid, line, arrived in zip(lines.line_id, lines.line, lines.arrived_at):
        if R.reason(source, line) is not None:
            continue
        values = R.parse(source, line)
        row = dict(zip(cols[:n_line], values))
        if source == "contracts" and row["block_number"] is None:
            continue
        if source == "scams" and row["id"] is None:
            continue
        key = tuple(row[k] for k in keys)
        if any(k is None for k in key):
            continue
        if "load_time" in cols:
            row["load_time"] = arrived.tz_convert(None).to_pydatetime()
        rank = (arrived, lid)
        if key not in winners or rank > winners[key][0]:
            winners[key] = (rank, row)
    out = []
    for rec in stored.to_dict("records"):
        if tuple(_norm(rec[k]) for k in keys) not in winners:
            out.append(tuple(_norm(rec[c]) for c in cols))
    for _, row in winners.values():
        out.append(tuple(_norm(row[c]) if not isinstance(row[c], list) else tuple(row[c]) for c in cols))
    return out


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("source", list(KEYS))
def test_merge_matches_brute_force(spark, tables, source):
    job = KEYS[source][2]
    got = Counter(tuple(_norm(v) for v in r) for r in rows_of(job(spark, str(data_dir() / tables)).collect()))
    want = Counter(_expected_merge(tables, source))
    assert got == want


def test_merge_is_idempotent(spark):
    root = str(data_dir() / "sf0.01")
    lines = read_export_lines(spark, root)
    once = I.merge_transaction_batch(read_transactions(spark, root), lines)
    twice = I.merge_transaction_batch(once, lines)
    assert Counter(map(tuple, once.collect())) == Counter(map(tuple, twice.collect()))
    merged_hashes = Counter(r.hash for r in once.collect())
    parsed = {r.hash for r in I.L.parse_transaction_lines(lines).collect()}
    assert all(merged_hashes[h] == 1 for h in parsed)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_dedupe_transactions_matches_sort(spark, tables):
    tx = pd.read_parquet(data_dir() / tables / "chain_tx.parquet")
    cols = list(tx.columns)
    others = [c for c in cols if c not in ("hash", "load_time", "block_number")]

    def key(rec):
        k = [-rec["load_time"].value, -rec["block_number"]]
        for c in others:
            v = _norm(rec[c])
            k.append((0,) if v is None else (1, v))
        return k

    best = {}
    for rec in tx.to_dict("records"):
        if rec["hash"] not in best or key(rec) < key(best[rec["hash"]]):
            best[rec["hash"]] = rec
    want = Counter(tuple(_norm(r[c]) for c in cols) for r in best.values())
    got = Counter(
        tuple(_norm(v) for v in r) for r in rows_of(jobs.dedupe_transactions(spark, str(data_dir() / tables)).collect())
    )
    assert got == want
    assert sum(got.values()) == tx.hash.nunique()


def test_apply_batch_commits_versions(spark, scratch_dir):
    root = str(data_dir() / "sf0.01")
    lines = read_export_lines(spark, root)
    table_root = str(scratch_dir / "tables")
    quarantine = str(scratch_dir / "quarantine")
    first = I.apply_batch(spark, table_root, lines, "contracts", quarantine)
    assert versioned.current_version(spark, f"{table_root}/chain_contracts") == first
    second = I.apply_batch(spark, table_root, lines, "contracts", quarantine)
    assert versioned.current_version(spark, f"{table_root}/chain_contracts") == second
    a = rows_of(spark.read.parquet(first).collect())
    b = rows_of(spark.read.parquet(second).collect())
    assert Counter(a) == Counter(b)
    q = spark.read.parquet(quarantine).collect()
    assert {r.line_id for r in q if r.reason != "missing_key"} == {
        r.line_id for r in I.L.quarantine_bad_lines(lines.where("source = 'contracts'")).collect()
    }
    unkeyed = I.L.parse_contract_lines(lines).where("block_number IS NULL").collect()
    assert {r.line_id for r in q if r.reason == "missing_key"} == {r.line_id for r in unkeyed} != set()


def test_lines_without_a_key_are_kept_for_review(spark, tmp_path):
    """Made-up lines: one has no hash, one no scam id."""
    tx = ",".join(["{}", "1", "0xb", "2", "0", "0xf", "0xt", "5", "21000", "7", "0x", "1500000000", "", "", "0"])
    lines = spark.createDataFrame(
        [(1, "transactions", tx.format("")), (2, "transactions", tx.format("0x1")), (3, "scams", "id,name,url,coin,category,subcategory,address,status")],
        "line_id long, source string, line string",
    ).selectExpr("*", "9L AS batch_id", "line_id AS line_no", "timestamp '2019-02-01' AS arrived_at")
    for source in ("transactions", "scams"):
        I.apply_batch(spark, str(tmp_path / "tables"), lines, source, str(tmp_path / "bad"))
    found = spark.read.parquet(str(tmp_path / "bad")).select("line_id", "reason").collect()
    assert {tuple(r) for r in found} == {(1, "missing_key"), (3, "missing_key")}
