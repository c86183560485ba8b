"""Report writers: per-run folders, resume after a stop, pair documents and their round trip."""

from __future__ import annotations

import datetime as dt
import os
import re

from ledgerscope import jobs
from ledgerscope.plans import reports as R
from ledgerscope.plans import series as SE
from ledgerscope.sinks import results as W
from ledgerscope.sources import load_dataset, read_transactions
from tests.compare import assert_same_rows, rows_of
from tests.conftest import data_dir


def test_run_folders_read_back_and_resume(spark, scratch_dir):
    t = load_dataset(spark, str(data_dir() / "sf0.01"))
    out = str(scratch_dir / "runs")
    run_id = "20190201T000000Z"
    # An interrupted earlier attempt of the same run left an unfinished folder behind.
    partial = os.path.join(out, run_id, "top_miners")
    os.makedirs(partial)
    summary = R.write_run_results(t["chain_tx"], t["chain_blocks"], t["chain_contracts"], t["scam_reports"], out, run_id)
    counts = dict(summary.collect())
    assert len(counts) == 8
    root = str(data_dir() / "sf0.01")
    for name in counts:
        want = getattr(jobs, name)(spark, root)
        got = spark.read.schema(want.schema).json(os.path.join(out, run_id, name))
        assert got.count() == counts[name] == want.count()
        assert_same_rows(got, [tuple(r) for r in want.collect()])
    stamps = {n: os.path.getmtime(os.path.join(out, run_id, n, "_SUCCESS")) for n in counts}
    again = dict(
        R.write_run_results(t["chain_tx"], t["chain_blocks"], t["chain_contracts"], t["scam_reports"], out, run_id).collect()
    )
    assert again == counts
    assert stamps == {n: os.path.getmtime(os.path.join(out, run_id, n, "_SUCCESS")) for n in counts}


def test_default_run_id_is_utc_and_colon_free():
    assert re.fullmatch(r"\d{8}T\d{6}Z-[0-9a-f]{8}", W.new_run_id())


def test_pair_document_round_trip(spark, scratch_dir):
    tx = read_transactions(spark, str(data_dir() / "sf0.01"))
    pairs = SE.encode_result_pairs(tx)
    doc_path = str(scratch_dir / "pairs-doc")
    W.write_pair_document(pairs.selectExpr("month", "CAST(substring_index(substring_index(pair_json, ',', -1), ']', 1) AS BIGINT) AS n"), "month", "n", doc_path)
    text = spark.read.text(doc_path, wholetext=True).first()[0].strip()
    assert text.startswith("[[") and text.endswith("]]") and "\n" not in text
    back = SE.month_pairs(spark, doc_path)
    want = jobs.monthly_tx_count(spark, str(data_dir() / "sf0.01"))
    assert_same_rows(back, [(m, float(n)) for m, n in want.collect()])


def test_reads_saved_positional_layout(spark, scratch_dir):
    # Made-up saved result in the positional layout, unordered, means in exponent form.
    path = scratch_dir / "saved.json"
    path.write_text('[["2018-02", 5e+19], ["2017-12", 1e+20], ["2018-01", 3e+20]]')
    rows = sorted(rows_of(SE.month_pairs(spark, str(path)).collect()))
    assert rows == [("2017-12", 1e20), ("2018-01", 3e20), ("2018-02", 5e19)]
    series = SE.monthly_series(spark, str(path), str(path)).collect()
    assert [r.series for r in series] == ["count"] * 3 + ["mean"] * 3
    assert [r.month_start for r in series[:3]] == [dt.date(2017, 12, 1), dt.date(2018, 1, 1), dt.date(2018, 2, 1)]


def test_monthly_series_is_chronological(spark):
    rows = jobs.monthly_series(spark, str(data_dir() / "sf0.01")).collect()
    keys = [(r.series, r.month_start) for r in rows]
    assert keys == sorted(keys)
    assert {r.series for r in rows} == {"count", "mean"}


def test_positional_layout(spark, scratch_dir):
    import json

    t = load_dataset(spark, str(data_dir() / "sf0.01"))
    out = str(scratch_dir / "positional")
    summary = dict(
        R.write_run_results(
            t["chain_tx"], t["chain_blocks"], t["chain_contracts"], t["scam_reports"], out, "r1", layout="positional"
        ).collect()
    )
    root = str(data_dir() / "sf0.01")
    for name, rows in summary.items():
        doc = json.loads(spark.read.text(os.path.join(out, "r1", name), wholetext=True).first()[0])
        assert len(doc) == rows == jobs.__dict__[name](spark, root).count()
    top = json.loads(spark.read.text(os.path.join(out, "r1", "top_contracts"), wholetext=True).first()[0])
    assert all(isinstance(a, str) and b[1] == "contract" for a, b in top)
    scams = json.loads(spark.read.text(os.path.join(out, "r1", "monthly_scam_value"), wholetext=True).first()[0])
    assert all(len(v) == 3 and isinstance(v[2], int) for _, v in scams)


def test_runs_started_together_keep_their_own_results(spark):
    ids = {W.new_run_id() for _ in range(50)}
    assert len(ids) == 50
