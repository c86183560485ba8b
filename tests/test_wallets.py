"""Wallet analyses against plain Python versions. All addresses and payments are made up or from the test tables."""

from __future__ import annotations

import random
from collections import defaultdict, deque

import numpy as np
import pandas as pd
import pytest

from ledgerscope import jobs, schemas
from ledgerscope.plans import models, wallets
from ledgerscope.plans.ingest import dedupe_transactions
from ledgerscope.sources import read_transactions
from tests.conftest import data_dir


def transfers(spark, rows: list[tuple]):
    """Transactions from (sender, receiver, value, time)."""
    hashed = [(f"h{i}", a, b, v, t) for i, (a, b, v, t) in enumerate(rows)]
    df = spark.createDataFrame(hashed, "hash string, from_address string, to_address string, value long, block_timestamp long")
    df = df.withColumn("value", df.value.cast("decimal(38,0)"))
    missing = {f.name: None for f in schemas.TRANSACTIONS if f.name not in df.columns}
    return df.selectExpr("*", *[f"CAST(NULL AS {schemas.TRANSACTIONS[c].dataType.simpleString()}) AS {c}" for c in missing])


def passed_on(rows: list[tuple]) -> dict[str, tuple[int, int]]:
    """Every address's queue of coins, oldest first."""
    events = []
    for sender, receiver, value, time in rows:
        if time is not None and value > 0 and sender != receiver:
            events.append((time, 1, sender, value))
            if receiver is not None:
                events.append((time, 0, receiver, value))
    queues, received, passed = defaultdict(deque), defaultdict(int), defaultdict(int)
    for time, spends, address, value in sorted(events):
        if not spends:
            queues[address].append([time, value])
            received[address] += value
            continue
        while value and queues[address]:
            coin = queues[address][0]
            used = min(value, coin[1])
            value, coin[1] = value - used, coin[1] - used
            if time - coin[0] <= 86_400:
                passed[address] += used
            if not coin[1]:
                queues[address].popleft()
    return {a: (received[a], p) for a, p in passed.items() if p}


def found_passed(df) -> dict[str, tuple[int, int]]:
    rows = wallets.pass_through_wallets(df).collect()
    assert all(r.passed_share == pytest.approx(int(r.passed_value) / int(r.received_value)) for r in rows)
    return {r.address: (int(r.received_value), int(r.passed_value)) for r in rows}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_pass_through_on_tables(spark, tables):
    tx = read_transactions(spark, str(data_dir() / tables))
    kept = dedupe_transactions(tx).select("from_address", "to_address", "value", "block_timestamp").collect()
    assert found_passed(tx) == passed_on([(a, b, int(v), t) for a, b, v, t in kept])


def test_pass_through_of_busy_wallets(spark):
    """Few wallets, many payments over some days, equal times included."""
    rng = random.Random(4)
    names = ["a", "b", "c", None]
    rows = [(rng.choice(names[:3]), rng.choice(names), rng.randrange(0, 50), rng.randrange(0, 12) * 43_200 + rng.choice([0, 0, 1, 500])) for _ in range(600)]
    assert found_passed(transfers(spark, rows)) == passed_on(rows)


def test_segments(spark):
    """Groups keep together what is alike, and each address lies in the nearest one."""
    root = str(data_dir() / "sf0.01")
    features = {}
    for r in jobs.address_activity(spark, root).collect():
        coins = (int(r.sent_value) / 1e18, int(r.received_value) / 1e18)
        features[r.address] = np.log10(1 + np.array([r.sent_count, r.received_count, *coins]))
    found = {r.address: r for r in jobs.wallet_segments(spark, root).collect()}
    assert set(found) == set(features)
    groups = defaultdict(list)
    for a, r in found.items():
        groups[r.segment].append(features[a])
    assert set(groups) == set(range(6))
    centres = np.array([np.mean(groups[i], 0) for i in range(6)])
    far = np.array([np.linalg.norm(centres - features[a], axis=1) for a in found])
    own = far[np.arange(len(far)), [r.segment for r in found.values()]]
    assert np.abs(own - [r.distance for r in found.values()]).max() < 0.01
    assert (own - far.min(1) <= 0.01).mean() >= 0.99
    assert len({(tuple(features[a]), r.segment) for a, r in found.items()}) == len({tuple(f) for f in features.values()})


def test_segments_of_few_wallets(spark):
    few = transfers(spark, [("a", "b", 5, 1), ("a", None, 5, 2)])
    assert sorted(r.segment for r in models.wallet_segments(few).collect()) == [0, 1]
    assert models.wallet_segments(few.limit(0)).isEmpty()
