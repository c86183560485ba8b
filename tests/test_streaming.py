"""Streaming jobs fed in arrival order, stopped and restarted, equal their batch results."""

from __future__ import annotations

import os
import time
from collections import Counter
from pathlib import Path

import pandas as pd
import pytest
import pyarrow as pa
import pyarrow.parquet as pq

from ledgerscope import jobs
from ledgerscope.sources import read_contracts, read_scams
from ledgerscope.streaming import jobs as SJ
from tests.compare import assert_same_rows, rows_of
from tests.conftest import data_dir


def _land(table: str, order: str, folder: Path, parts: int, tables: str = "sf0.01") -> list[Path]:
    """Split a table into ``parts`` files in ``order`` order (the test's own arrival replay)."""
    t = pq.read_table(data_dir() / tables / f"{table}.parquet")
    df = t.to_pandas().sort_values(order, kind="stable")
    chunks = [df.iloc[i * len(df) // parts:(i + 1) * len(df) // parts] for i in range(parts)]
    files = []
    folder.mkdir(parents=True, exist_ok=True)
    for i, chunk in enumerate(chunks):
        staged = folder.parent / f".{folder.name}-{i}.parquet"
        pq.write_table(pa.Table.from_pandas(chunk, schema=t.schema, preserve_index=False), staged)
        files.append(staged)
    return files


def _release(files: list[Path], folder: Path, start: int, stop: int) -> None:
    base = time.time() - 1000
    for i in range(start, stop):
        target = folder / f"part-{i:04d}.parquet"
        os.replace(files[i], target)
        os.utime(target, (base + i, base + i))


def _run_twice(start, folder, files, *args):
    """Land half the files, run, land the rest, run again from the same checkpoint."""
    _release(files, folder, 0, len(files) // 2)
    start(*args).awaitTermination()
    _release(files, folder, len(files) // 2, len(files))
    start(*args).awaitTermination()


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_stream_monthly_activity(spark, scratch_dir, tables):
    base = scratch_dir / f"s_monthly_{tables}"
    land = base / "landing"
    files = _land("chain_tx", "load_time", land, 6, tables)
    _run_twice(SJ.start_monthly_activity, land, files, spark, str(land), str(base / "out"), str(base / "ckpt"), 1)
    got = SJ.read_monthly_activity(spark, str(base / "out"))
    want = jobs.monthly_activity_report(spark, str(data_dir() / tables))
    assert_same_rows(got, [tuple(r) for r in want.collect()])


def test_stream_contract_gas(spark, scratch_dir):
    base = scratch_dir / "s_gas"
    land = base / "landing"
    files = _land("chain_tx", "load_time", land, 4)
    contracts = read_contracts(spark, str(data_dir() / "sf0.01"))
    _run_twice(SJ.start_contract_gas, land, files, spark, str(land), contracts, str(base / "out"), str(base / "ckpt"), 1)
    got = SJ.read_contract_gas(spark, str(base / "out"))
    want = jobs.monthly_contract_gas(spark, str(data_dir() / "sf0.01"))
    assert_same_rows(got, [tuple(r) for r in want.collect()])


def test_stream_miner_totals(spark, scratch_dir):
    base = scratch_dir / "s_miners"
    land = base / "landing"
    files = _land("chain_blocks", "load_time", land, 4)
    _run_twice(SJ.start_miner_totals, land, files, spark, str(land), str(base / "out"), str(base / "ckpt"), 1)
    got = SJ.read_miner_totals(spark, str(base / "out"))
    want = jobs.miner_share(spark, str(data_dir() / "sf0.01")).select("miner", "total_size", "block_count")
    assert_same_rows(got, [tuple(r) for r in want.collect()])


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_stream_wallet_sessions(spark, scratch_dir, tables):
    base = scratch_dir / f"s_sessions_{tables}"
    land = base / "landing"
    files = _land("chain_tx", "load_time", land, 4, tables)
    _run_twice(SJ.start_wallet_sessions, land, files, spark, str(land), str(base / "out"), str(base / "ckpt"), 1)
    tx = pd.read_parquet(data_dir() / tables / "chain_tx.parquet").dropna(subset="block_timestamp")
    want = []
    for address, own in tx.sort_values("block_timestamp").groupby("from_address", dropna=False):
        for _, part in own.groupby((own.block_timestamp.diff() > 86_400).cumsum()):
            times = part.block_timestamp
            want.append((address, int(times.min()), int(times.max()), len(part), int(sum(part.value))))
    assert_same_rows(SJ.read_wallet_sessions(spark, str(base / "out")), want)


def test_stream_scam_alerts(spark, scratch_dir):
    base = scratch_dir / "s_alerts"
    land = base / "landing"
    files = _land("chain_tx", "load_time", land, 4)
    scams = read_scams(spark, str(data_dir() / "sf0.01"))
    _run_twice(SJ.start_scam_alerts, land, files, spark, str(land), scams, str(base / "out"), str(base / "ckpt"), 1)
    got = Counter(rows_of(SJ.read_scam_alerts(spark, str(base / "out")).collect()))
    tx = pd.read_parquet(data_dir() / "sf0.01" / "chain_tx.parquet")
    sc = pd.read_parquet(data_dir() / "sf0.01" / "scam_reports.parquet")
    m = tx[tx.block_timestamp.notna()].merge(sc, left_on="to_address", right_on="address")
    want = Counter(
        (h, int(t), a, int(v), int(i), c)
        for h, t, a, v, i, c in zip(m.hash, m.block_timestamp, m.to_address, m.value, m.id, m.category)
    )
    assert got == want


def test_stream_line_ingest(spark, scratch_dir):
    base = scratch_dir / "s_lines"
    land = base / "landing"
    files = _land("export_lines", "arrived_at", land, 4)
    args = (spark, str(land), str(base / "typed"), str(base / "quarantine"), str(base / "ckpt"), 1)
    _run_twice(SJ.start_line_ingest, land, files, *args)
    root = str(data_dir() / "sf0.01")
    got = SJ.read_ingested_transactions(spark, str(base / "typed"))
    assert_same_rows(got, [tuple(r) for r in jobs.parse_transaction_lines(spark, root).collect()])
    q = SJ.read_ingest_quarantine(spark, str(base / "quarantine"))
    want_q = jobs.quarantine_bad_lines(spark, root).where("source = 'transactions'")
    assert_same_rows(q, [tuple(r) for r in want_q.collect()])


def test_replayed_epoch_is_written_once(spark, scratch_dir):
    from ledgerscope.streaming import io

    out = str(scratch_dir / "epochs")
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    io.write_epoch(rows, out, 0)
    io.write_epoch(rows, out, 1)
    io.write_epoch(rows.where("k = 1"), out, 1)  # the batch of epoch 1 is replayed after a failure
    got = sorted(tuple(r) for r in io.appended_rows(spark, out, rows.schema).collect())
    assert got == [(1, "a"), (1, "a"), (2, "b")]
    latest = sorted(tuple(r) for r in io.latest_rows(spark, out, ["k"], rows.schema).collect())
    assert latest == [(1, "a"), (2, "b")]


def test_contract_gas_batches_send_no_addresses_through_the_driver(spark):
    from ledgerscope.streaming.jobs import contract_gas_delta, contract_rows

    contracts = spark.createDataFrame([("c",), ("c",), ("d",), (None,)], "address string")
    batch = spark.createDataFrame([("c", 5, 0), ("c", 2, 0), ("e", 1, 0), (None, 1, 0), ("d", 9, None)], "to_address string, gas long, block_timestamp long")
    delta = contract_gas_delta(batch, contract_rows(contracts))
    assert [(r.total_gas, r.tx_count) for r in delta.collect()] == [(14, 4)]
    assert "BroadcastExchange" not in delta._jdf.queryExecution().executedPlan().toString()
