"""Approximate analyses stay within their stated error bounds of the exact answers."""

from __future__ import annotations

import math
from collections import Counter

import pandas as pd

from ledgerscope import jobs
from tests.conftest import data_dir


def _valid(tables):
    tx = pd.read_parquet(data_dir() / tables / "chain_tx.parquet")
    tx = tx[tx.block_timestamp.notna()].copy()
    tx["month"] = pd.to_datetime(tx.block_timestamp.astype("int64"), unit="s", utc=True).dt.strftime("%Y-%m")
    return tx


def _exact_quantile(values, q):
    v = sorted(values)
    need = math.ceil(q * len(v))
    return v[max(need, 1) - 1]


def test_gas_price_quantiles(spark):
    for tables in ("sf0.01", "odd"):
        tx = _valid(tables)
        got = {r.month: r for r in jobs.gas_price_quantiles(spark, str(data_dir() / tables)).collect()}
        for month, g in tx.groupby("month"):
            prices = [float(x) for x in g.gas_price]
            for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
                value = getattr(got[month], name)
                lo = _exact_quantile(prices, max(q - 0.01, 0.0))
                hi = _exact_quantile(prices, min(q + 0.01, 1.0))
                exact = _exact_quantile(prices, q)
                assert lo <= value <= hi or abs(value - exact) <= 0.02 * exact, (month, name)


def test_distinct_senders(spark):
    tx = _valid("sf0.01")
    got = {r.month: r.est_senders for r in jobs.approx_distinct_senders(spark, str(data_dir() / "sf0.01")).collect()}
    for month, g in tx.groupby("month"):
        exact = g.from_address.nunique()
        assert abs(got[month] - exact) <= 0.02 * exact


def test_heavy_hitters(spark):
    for tables in ("sf0.01", "odd"):
        tx = _valid(tables)
        n = len(tx)
        share = {a: c / n for a, c in Counter(tx.to_address.dropna()).items()}
        got = {r.address: r.est_share for r in jobs.heavy_hitter_receivers(spark, str(data_dir() / tables)).collect()}
        assert {a for a, s in share.items() if s >= 0.01} <= set(got)
        assert all(share[a] >= 0.009 for a in got)
        assert all(abs(got[a] - share[a]) <= 0.001 for a in got)
