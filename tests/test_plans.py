"""Physical plans: no Python evaluation or cartesian products, pruned scans, bounded top-k."""

from __future__ import annotations

import inspect

import pytest

from ledgerscope import jobs
from tests.conftest import data_dir

# Jobs that write results or iterate (their returned frames read back written or checkpointed
# data) are covered by their own tests.
SIDE_EFFECTS = {
    "write_run_results", "monthly_activity_report", "top_contracts_report", "top_miners_report",
    "gas_trends_report", "scam_flows_report", "read_pair_results", "monthly_series",
    "scam_fund_tracing", "address_clusters", "address_rank", "sample_transactions",
    "scam_address_classifier",
}
PLAIN = sorted(
    name
    for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == jobs.__name__ and name not in SIDE_EFFECTS and not name.startswith("_")
)


def plan(df) -> str:
    df.collect()  # so the adaptive plan is final
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLAIN)
def test_no_python_or_cartesian(spark, name):
    p = plan(getattr(jobs, name)(spark, str(data_dir() / "sf0.01")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in p, (name, bad)


def test_top_k_is_take_ordered(spark):
    for name in ("top_contracts", "top_miners", "top_receivers", "scam_ranking"):
        assert "TakeOrderedAndProject" in plan(getattr(jobs, name)(spark, str(data_dir() / "sf0.01"))), name


def test_per_group_top_k_limits_before_shuffle(spark):
    for name in ("contract_top_by_month", "miner_top_by_month"):
        p = getattr(jobs, name)(spark, str(data_dir() / "sf0.01"))._jdf.queryExecution().executedPlan().toString()
        assert "WindowGroupLimit" in p and "Partial" in p, name


def test_scans_are_pruned_and_filtered(spark):
    df = jobs.monthly_tx_count(spark, str(data_dir() / "sf0.01"))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<block_timestamp:bigint>" in text or "struct<block_timestamp:bigint>" in text
    assert "isnotnull(block_timestamp" in text.lower()
    tc = jobs.top_contracts(spark, str(data_dir() / "sf0.01"))._jdf.queryExecution().executedPlan().toString()
    assert "struct<to_address:string,value:decimal(38,0),block_timestamp:bigint>" in tc
    assert "struct<address:string>" in tc
