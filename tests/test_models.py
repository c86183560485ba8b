"""Trend, forecast, sample and scoring checked against brute-force versions."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pandas as pd

from ledgerscope import jobs
from tests.conftest import data_dir


def _valid_months(tables="sf0.01"):
    tx = pd.read_parquet(data_dir() / tables / "chain_tx.parquet")
    tx = tx[tx.block_timestamp.notna()].copy()
    tx["month"] = pd.to_datetime(tx.block_timestamp.astype("int64"), unit="s", utc=True).dt.strftime("%Y-%m")
    return tx


def test_gas_price_trend_matches_polyfit(spark):
    tx = _valid_months()
    g = tx.groupby("month").agg(total=("gas_price", lambda s: sum(int(x) for x in s)), n=("gas_price", "size"))
    g = g[g.total != 0]
    x = np.array([(int(m[:4]) - 2015) * 12 + int(m[5:]) - 8 for m in g.index], dtype=float)
    y = np.log10(g.total.astype(float).values / g.n.values)
    slope, intercept = np.polyfit(x, y, 1)
    r2 = np.corrcoef(x, y)[0, 1] ** 2
    row = jobs.gas_price_trend(spark, str(data_dir() / "sf0.01")).first()
    assert math.isclose(row.slope, slope, rel_tol=1e-9)
    assert math.isclose(row.intercept, intercept, rel_tol=1e-9)
    assert math.isclose(row.r2, r2, rel_tol=1e-6)
    assert row.months == len(g)


def test_forecast_matches_loglinear_fit(spark):
    tx = _valid_months()
    # The table ends on 27 January 2019, so that month is only part-filled.
    counts = tx.groupby("month").size().sort_index()[:-1]
    idx = np.array([(int(m[:4]) - 2015) * 12 + int(m[5:]) - 8 for m in counts.index])
    keep = idx > idx.max() - 12
    b, a = np.polyfit(idx[keep], np.log(counts.values[keep]), 1)
    rows = jobs.monthly_tx_forecast(spark, str(data_dir() / "sf0.01")).orderBy("month").collect()
    assert [r.month for r in rows] == ["2019-01", "2019-02", "2019-03", "2019-04", "2019-05", "2019-06"]
    for h, r in enumerate(rows, start=1):
        assert math.isclose(r.forecast, math.exp(a + b * (idx.max() + h)), rel_tol=1e-9)
        assert r.lower <= r.forecast <= r.upper


def test_sample_sizes_membership_and_determinism(spark):
    root = str(data_dir() / "sf0.01")
    tx = _valid_months()
    first = jobs.sample_transactions(spark, root).collect()
    second = jobs.sample_transactions(spark, root).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, second))
    got = Counter(r.month for r in first)
    for month, n in tx.groupby("month").size().items():
        assert got[month] == max(1, math.floor(0.01 * n + 0.5)), month
    valid = Counter(zip(tx.hash, tx.block_timestamp.astype("int64")))
    drawn = Counter((r.hash, r.block_timestamp) for r in first)
    assert all(valid[k] >= c for k, c in drawn.items())


def test_sample_is_uniform_over_many_seeds(spark):
    from pyspark.sql import functions as F

    from ledgerscope.operators.sampling import exact_stratified_sample

    rows = spark.range(200).select(F.lit("s").alias("g"), F.col("id"))
    hits = Counter()
    for seed in range(20):
        for r in exact_stratified_sample(rows, ["g"], 0.1, seed).collect():
            hits[r.id] += 1
    assert sum(hits.values()) == 20 * 20
    # Every row is drawn with probability 0.1; over 20 draws no row should dominate.
    assert max(hits.values()) <= 9
    assert len(hits) > 150


def test_classifier_scores_every_receiver(spark):
    tx = _valid_months()
    scams = pd.read_parquet(data_dir() / "sf0.01" / "scam_reports.parquet")
    rows = jobs.scam_address_classifier(spark, str(data_dir() / "sf0.01")).collect()
    receivers = set(tx.to_address.dropna())
    assert {r.address for r in rows} == receivers
    assert all(0.0 <= r.score <= 1.0 for r in rows)
    listed = set(scams.address.dropna())
    assert all(r.listed == (r.address in listed) for r in rows)
    assert not any(r.holdout for r in rows)
    trained = rows
    pos = [r.score for r in trained if r.listed]
    neg = [r.score for r in trained if not r.listed]
    auc = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg) / (len(pos) * len(neg))
    assert auc > 0.5


def test_classifier_held_out_accuracy(spark):
    from ledgerscope.plans.models import holdout_auc, scam_address_scores
    from ledgerscope.sources import read_contracts, read_scams, read_transactions

    root = str(data_dir() / "sf0.1")
    scores = scam_address_scores(
        read_transactions(spark, root), read_scams(spark, root), read_contracts(spark, root), holdout=0.25
    )
    held = scores.where("holdout")
    assert held.where("listed").count() > 0
    assert holdout_auc(scores) > 0.65


def test_forecast_leaves_out_a_part_filled_last_month(spark):
    from ledgerscope.plans.models import monthly_tx_forecast
    from ledgerscope.sources import read_transactions

    whole = read_transactions(spark, str(data_dir() / "sf0.01"))
    until_october = whole.where("block_timestamp < unix_timestamp(timestamp'2018-11-01 00:00:00 UTC')")
    into_november = whole.where("block_timestamp < unix_timestamp(timestamp'2018-11-10 00:00:00 UTC')")
    first, second = (sorted(map(tuple, monthly_tx_forecast(tx).collect())) for tx in (until_october, into_november))
    assert first[0][0] == "2018-11"
    assert [r[0] for r in first] == [r[0] for r in second]
    assert all(math.isclose(a[1], b[1], rel_tol=1e-9) for a, b in zip(first, second))


def test_sample_does_not_depend_on_file_splits(spark):
    root = str(data_dir() / "sf0.01")
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    drawn = []
    for size in ("64k", "128m"):
        spark.conf.set(key, size)
        drawn.append(sorted(map(tuple, jobs.sample_transactions(spark, root).collect())))
    spark.conf.set(key, before)
    assert drawn[0] == drawn[1]
