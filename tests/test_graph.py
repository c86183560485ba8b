"""Graph analyses against brute-force versions computed in plain Python."""

from __future__ import annotations

from collections import defaultdict, deque

import pandas as pd
import pytest

from ledgerscope import jobs
from tests.conftest import data_dir


def _tx(tables: str) -> pd.DataFrame:
    tx = pd.read_parquet(data_dir() / tables / "chain_tx.parquet")
    return tx[tx.block_timestamp.notna()]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_fund_tracing_matches_bfs(spark, tables):
    tx = _tx(tables)
    scams = pd.read_parquet(data_dir() / tables / "scam_reports.parquet")
    out = defaultdict(set)
    for a, b, v in zip(tx.from_address, tx.to_address, tx.value):
        if b is not None and v > 0:
            out[a].add(b)
    seeds = set(scams.address.dropna())
    hop = {s: 0 for s in seeds}
    q = deque(seeds)
    while q:
        u = q.popleft()
        if hop[u] == 3:
            continue
        for w in out.get(u, ()):
            if w not in hop:
                hop[w] = hop[u] + 1
                q.append(w)
    want = {(a, h) for a, h in hop.items() if h > 0}
    got = {(r.address, r.hop) for r in jobs.scam_fund_tracing(spark, str(data_dir() / tables)).collect()}
    assert got == want


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_clusters_match_union_find(spark, tables):
    tx = _tx(tables)
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in zip(tx.from_address, tx.to_address):
        find(a)
        if b is not None:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for x in list(parent):
        members[find(x)].append(x)
    want = {}
    for group in members.values():
        smallest = min(group, key=lambda s: s.encode())
        for x in group:
            want[x] = smallest
    got = {r.address: r.cluster for r in jobs.address_clusters(spark, str(data_dir() / tables)).collect()}
    assert got == want


def test_rank_matches_power_iteration(spark):
    import numpy as np

    tx = _tx("sf0.01")
    nodes = sorted(set(tx.from_address) | set(tx.to_address.dropna()))
    index = {a: i for i, a in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for a, b in zip(tx.from_address, tx.to_address):
        if b is not None:
            w[index[a], index[b]] += 1
    out = w.sum(axis=1)
    p = np.divide(w, out[:, None], out=np.zeros_like(w), where=out[:, None] > 0)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        s = r[out == 0].sum()
        r = 0.15 / n + 0.85 * (r @ p + s / n)
    got = {row.address: row.rank for row in jobs.address_rank(spark, str(data_dir() / "sf0.01")).collect()}
    assert set(got) == set(nodes)
    rel = max(abs(got[a] - r[index[a]]) / r[index[a]] for a in nodes)
    assert rel < 0.01
    assert abs(sum(got.values()) - 1.0) < 1e-9


def test_rank_with_hub_split_matches_default(spark):
    from pyspark.sql import functions as F

    from ledgerscope.operators.graph import pagerank
    from ledgerscope.sources import read_transactions

    tx = read_transactions(spark, str(data_dir() / "sf0.01")).where("block_timestamp IS NOT NULL")
    edges = tx.where("to_address IS NOT NULL").groupBy(
        F.col("from_address").alias("src"), F.col("to_address").alias("dst")
    ).agg(F.count(F.lit(1)).cast("double").alias("w"))
    nodes = tx.select(F.col("from_address").alias("node")).unionByName(
        tx.where("to_address IS NOT NULL").select(F.col("to_address").alias("node"))
    )
    # A hub degree of 5 sends every busy sender through the broadcast hub path.
    split = {r.node: r.rank for r in pagerank(edges, nodes, hub_degree=5).collect()}
    plain = {r.address: r.rank for r in jobs.address_rank(spark, str(data_dir() / "sf0.01")).collect()}
    assert set(split) == set(plain)
    assert max(abs(split[a] - plain[a]) / plain[a] for a in plain) < 1e-4


def test_clusters_with_hub_split_match_default(spark):
    from pyspark.sql import functions as F

    from ledgerscope.operators.graph import connected_components
    from ledgerscope.sources import read_transactions

    tx = read_transactions(spark, str(data_dir() / "odd")).where("block_timestamp IS NOT NULL")
    edges = tx.where("to_address IS NOT NULL").select(F.col("from_address").alias("a"), F.col("to_address").alias("b"))
    nodes = tx.select(F.col("from_address").alias("node")).unionByName(
        tx.where("to_address IS NOT NULL").select(F.col("to_address").alias("node"))
    )
    # A hub degree of 3 sends every well-connected vertex through the broadcast hub path.
    split = {r.node: r.label for r in connected_components(edges, nodes, hub_degree=3).collect()}
    plain = {r.address: r.cluster for r in jobs.address_clusters(spark, str(data_dir() / "odd")).collect()}
    assert split == plain


def test_fund_tracing_with_hub_split_matches_default(spark):
    from pyspark.sql import functions as F

    from ledgerscope.operators.graph import shortest_hops
    from ledgerscope.sources import read_scams, read_transactions

    root = str(data_dir() / "sf0.01")
    tx = read_transactions(spark, root).where("block_timestamp IS NOT NULL AND value > 0 AND to_address IS NOT NULL")
    edges = tx.select(F.col("from_address").alias("src"), F.col("to_address").alias("dst"))
    seeds = read_scams(spark, root).select(F.col("address").alias("node"))
    # A hub degree of 2 sends most senders through the broadcast hub path.
    split = {(r.node, r.hop) for r in shortest_hops(edges, seeds, 3, hub_degree=2).collect()}
    plain = {(r.address, r.hop) for r in jobs.scam_fund_tracing(spark, root).collect()}
    assert split == plain


def _cores(neighbours: dict) -> dict:
    """Core numbers by taking away the vertex with the fewest neighbours left."""
    left = {a: set(b) for a, b in neighbours.items()}
    cores, k = {}, 0
    while left:
        a = min(left, key=lambda x: len(left[x]))
        k = max(k, len(left[a]))
        cores[a] = k
        for b in left.pop(a):
            left[b].discard(a)
    return cores


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_core_wallets_match_peeling(spark, tables):
    tx = _tx(tables)
    neighbours = defaultdict(set)
    for a, b in zip(tx.from_address, tx.to_address):
        neighbours[a]
        if b is not None and a != b:
            neighbours[a].add(b)
            neighbours[b].add(a)
        elif b is not None:
            neighbours[b]
    cores = _cores(neighbours)
    found = {r.address: (r.neighbours, r.core) for r in jobs.core_wallets(spark, str(data_dir() / tables)).collect()}
    assert found == {a: (len(n), cores[a]) for a, n in neighbours.items()}


def _random_links(n: int, links: int) -> list[tuple[str, str]]:
    import random

    rng = random.Random(9)
    hub = [("v000", f"v{rng.randrange(n):03d}") for _ in range(links // 4)]
    return hub + [(f"v{rng.randrange(n):03d}", f"v{min(n - 1, int(rng.expovariate(8 / n))):03d}") for _ in range(links)]


@pytest.mark.parametrize("hub_degree", [None, 4])
def test_cores_and_rings_of_random_links(spark, hub_degree):
    """Dense enough for several cores; rings checked by following links from every vertex."""
    from ledgerscope.operators.density import circular_groups, core_numbers

    links = _random_links(120, 190)
    links += [(f"w{i}", f"w{i // 4 * 4 + (i + 1) % 4}") for i in range(12)] + [("v001", "w0"), ("w1", "w5")]
    df = spark.createDataFrame(links, "src string, dst string")
    neighbours, ahead = defaultdict(set), defaultdict(set)
    for a, b in links:
        neighbours[a], neighbours[b]
        ahead[a].add(b)
        if a != b:
            neighbours[a].add(b)
            neighbours[b].add(a)
    nodes = spark.createDataFrame([(a,) for a in neighbours], "node string")
    cores = core_numbers(df.toDF("a", "b"), nodes, hub_degree)
    assert {r.node: r.core for r in cores.collect()} == _cores(neighbours)

    def reach(a):
        seen, waiting = set(), [a]
        while waiting:
            new = ahead[waiting.pop()] - seen
            seen |= new
            waiting += new
        return seen

    reached = {a: reach(a) for a in list(neighbours)}
    want = {}
    for a in reached:
        ring = {b for b in reached[a] if a in reached[b]} | {a}
        if len(ring) > 1:
            want[a] = min(ring)
    assert len(set(want.values())) > 1
    assert {r.node: r.ring for r in circular_groups(df, hub_degree).collect()} == want


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_circular_transfers(spark, tables):
    from ledgerscope.plans.ingest import dedupe_transactions
    from ledgerscope.sources import read_transactions

    kept = dedupe_transactions(read_transactions(spark, str(data_dir() / tables))).where("block_timestamp IS NOT NULL")
    rows = kept.selectExpr("date_format(timestamp_seconds(block_timestamp div 86400 * 86400 + 43200), 'yyyy-MM') AS m", "from_address", "to_address", "value")
    months = defaultdict(list)
    for m, a, b, v in rows.collect():
        if v > 0 and b is not None and a != b:
            months[m].append((a, b, int(v)))
    want = set()
    for m, moved in months.items():
        ahead = defaultdict(set)
        for a, b, _ in moved:
            ahead[a].add(b)
        reached = {}
        for a in {x for pair in moved for x in pair[:2]}:
            seen, waiting = set(), [a]
            while waiting:
                new = ahead[waiting.pop()] - seen
                seen |= new
                waiting += new
            reached[a] = seen
        for a in reached:
            ring = {b for b in reached[a] if a in reached[b]}
            if len(ring) > 1:
                sent = sum(v for x, y, v in moved if x == a and y in ring)
                received = sum(v for x, y, v in moved if y == a and x in ring)
                want.add((m, a, min(ring), len(ring), sent, received))
    found = {(r.month, r.address, r.ring, r.ring_size, int(r.sent_inside), int(r.received_inside)) for r in jobs.circular_transfers(spark, str(data_dir() / tables)).collect()}
    assert found == want


@pytest.mark.parametrize("search", ["connected_components", "core_numbers"])
def test_rounds_move_numbers_instead_of_names(spark, monkeypatch, search):
    from ledgerscope.operators import density, graph

    moved, place = set(), graph.checkpoint_placed
    monkeypatch.setattr(graph, "checkpoint_placed", lambda df, *args: moved.update(t for _, t in df.dtypes) or place(df, *args))
    links = spark.createDataFrame([("b", "a"), ("a", "b"), ("c", "b"), ("e", "d")], "a string, b string")
    nodes = spark.createDataFrame([(x,) for x in "edcba"] + [(None,)], "node string")
    found = getattr(density if search == "core_numbers" else graph, search)(links, nodes)
    want = {("a", "a"), ("b", "a"), ("c", "a"), ("d", "d"), ("e", "d"), (None, None)}
    if search == "core_numbers":
        want = {("a", 1, 1), ("b", 2, 1), ("c", 1, 1), ("d", 1, 1), ("e", 1, 1), (None, 0, 0)}
    assert {tuple(r) for r in found.collect()} == want
    assert moved == {"bigint"}
