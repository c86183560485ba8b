"""Upkeep of the stored monthly result, kept rows of the audit, runs from text files, and small inputs."""

from __future__ import annotations

import os

import pytest

from ledgerscope import __main__ as cli
from ledgerscope import jobs, schemas
from ledgerscope.operators.sampling import exact_stratified_sample
from ledgerscope.plans import audit, ingest, models, monthly, refresh
from ledgerscope.session import INPUT_FORMAT_KEY, OUTPUT_ROOT_KEY, RUN_ID_KEY
from ledgerscope.sources import load_dataset, read_export_lines, read_receipts, read_transactions
from tests.conftest import data_dir


def months(df) -> set:
    return {tuple(r) for r in df.collect()}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_refresh_equals_recomputation_and_settles(spark, tmp_path, tables):
    root, folder = str(data_dir() / tables), str(tmp_path / "activity")
    tx, lines = read_transactions(spark, root), read_export_lines(spark, root)
    refresh.write_monthly_activity(tx, folder)
    files = {os.path.join(d, f) for d, _, names in os.walk(folder) for f in names}
    first = refresh.refresh_monthly_activity(tx, lines, folder, str(tmp_path / "bad")).collect()
    merged = ingest.merge_transaction_batch(tx, lines)
    counts, means = (months(f(merged)) for f in (monthly.monthly_tx_count, monthly.monthly_avg_value))
    assert months(refresh.read_monthly_activity(spark, folder).drop("avg_value")) == counts
    assert {r.month for r in first if r.changed} and months(refresh.read_monthly_activity(spark, folder).drop("tx_count")) == means
    kept = {os.path.join(d, f) for d, _, names in os.walk(folder) for f in names}
    same = [r.month for r in first if not r.changed]
    assert len(files & kept) >= len(same)  # files of other months stay
    # Neither a second run nor one on the merged table changes anything.
    for table in (tx, merged):
        again = refresh.refresh_monthly_activity(table, lines, folder, str(tmp_path / "bad"))
        assert months(again.drop("old_tx_count", "changed")) == {tuple(r)[:3] for r in first}
    assert again.where("changed").isEmpty()


def test_audit_keeps_broken_rows(spark, tmp_path):
    root = str(data_dir() / "sf0.01")
    tables = load_dataset(spark, root) | {"chain_receipts": read_receipts(spark, root)}
    report = {r.rule: r.broken for r in audit.ledger_audit(tables, str(tmp_path)).collect()}
    for name, rules in audit.RULES.items():
        if any(report[r] for r in rules):
            kept = spark.read.parquet(str(tmp_path / name))
            assert set(kept.columns) == {*schemas.TABLES[name].fieldNames(), "rule"}
            assert {r.rule: r["count"] for r in kept.groupBy("rule").count().collect()} == {r: report[r] for r in rules if report[r]}


def test_sample_of_equal_rows(spark):
    rows = spark.range(1000).selectExpr("'2018-01' AS m", "'same' AS x").unionByName(spark.range(300).selectExpr("'2018-02' AS m", "string(id) AS x"))
    for seed in range(4):
        sizes = exact_stratified_sample(rows, ["m"], 0.01, seed).groupBy("m").count().collect()
        assert {r.m: r["count"] for r in sizes} == {"2018-01": 10, "2018-02": 3}


def test_forecast_from_one_month(spark):
    last_day = 1517443200 - 3600  # 31 January 2018
    tx = read_transactions(spark, str(data_dir() / "sf0.01")).limit(20).selectExpr("* EXCEPT (block_timestamp)", f"{last_day} AS block_timestamp")
    found = models.monthly_tx_forecast(tx).collect()
    assert [round(r.forecast) for r in found] == [20] * 6


@pytest.fixture
def settings(spark):
    yield spark.conf.set
    for key in (INPUT_FORMAT_KEY, OUTPUT_ROOT_KEY, RUN_ID_KEY):
        spark.conf.unset(key)


def test_jobs_of_one_run_keep_their_own_results(spark, tmp_path, settings):
    settings(OUTPUT_ROOT_KEY, str(tmp_path))
    settings(RUN_ID_KEY, "one")
    root = str(data_dir() / "sf0.01")
    jobs.write_run_results(spark, root).collect()
    tables = months(jobs.monthly_activity_report(spark, root).drop("avg_value"))
    from_text = jobs.export_text_run(spark, root).where("result_name = 'monthly_tx_count'").select("month", "tx_count")
    lines = jobs.parse_transaction_lines(spark, root)
    assert months(from_text) == months(monthly.monthly_tx_count(lines)) != tables
    assert months(spark.read.json(str(tmp_path / "one" / "monthly_tx_count")).select("month", "tx_count")) == tables


def test_analyses_of_text_files(spark, tmp_path, settings):
    """Text exports of the four tables give what their parsed lines give."""
    root = str(data_dir() / "sf0.01")
    lines = read_export_lines(spark, root)
    names = {"transactions": "chain_tx", "blocks": "chain_blocks", "contracts": "chain_contracts", "scams": "scam_reports"}
    for source, name in names.items():
        lines.where(lines.source == source).select("line").write.text(str(tmp_path / f"{name}.csv"))
    want = months(monthly.monthly_tx_count(jobs.parse_transaction_lines(spark, root)))
    out = str(tmp_path / "result")
    assert cli.main(["monthly_tx_count", str(tmp_path), "--input-format", "csv", "--output", out, "--format", "parquet"]) == 0
    assert months(spark.read.parquet(out)) == want
    settings(OUTPUT_ROOT_KEY, str(tmp_path / "runs"))
    run = jobs.export_text_run(spark, str(tmp_path)).where("result_name = 'monthly_tx_count'")
    assert months(run.select("month", "tx_count")) == want
