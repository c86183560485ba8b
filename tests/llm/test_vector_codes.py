"""Vector codes against a full search in every round."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np

from ledgerscope.llm import vector_codes


def test_active_entries_give_the_full_search():
    """Small whole numbers, so that many entries are equally near."""
    rng = np.random.default_rng(1)
    for share in (0, 0.1, 0.6, 1):
        parts, before = rng.integers(0, 5, (500, 2)), rng.integers(0, 5, (30, 2))
        moved = rng.random(30) < share
        after = np.where(moved[:, None], rng.integers(0, 5, (30, 2)), before)
        found = vector_codes.reassign(parts, after, moved, *vector_codes.assign(parts, before))
        assert all(np.array_equal(a, b) for a, b in zip(found, vector_codes.assign(parts, after)))


def test_codes(spark):
    rng = np.random.default_rng(2)
    vectors = np.round(rng.standard_normal((400, 8)), 1)
    vectors[300:] = vectors[:100]
    data = [(i, v.tolist(), i % 3 or None) for i, v in enumerate(vectors)]
    odd = [(900, None, 1), (901, [None] * 8, 1), (902, [float("nan")] * 8, 1), (903, [float("inf")] * 8, 1), (904, [1.0], 1), (905, [], 1)]
    df = spark.createDataFrame(data + odd, "vec_id long, embedding array<double>, label int").repartition(4)
    coded, books = vector_codes.compress_vectors(df.selectExpr("*", "1 AS id", "2 AS error"), places=4, entries=12, rounds=3)
    whole = np.floor(vectors * 256).astype(int).reshape(-1, 4, 2)
    entries = whole[:12].transpose(1, 0, 2).copy()
    for step in range(4):
        far = ((whole[:, :, None] - entries[None]) ** 2).sum(3)
        best = far.argmin(2)
        for p in range(4):
            for k in set(best[:, p].tolist()) if step < 3 else ():
                mine = whole[best[:, p] == k, p]
                entries[p, k] = mine.sum(0) // len(mine)
    errors = far.min(2).sum(1)
    by_label = defaultdict(int)
    for (_, _, label), error in zip(data, errors.tolist()):
        by_label[label] += error
    found = {r.id: tuple(r)[1:] for r in coded.collect()}
    assert found == {i: (bytes(best[i].tolist()).hex(), errors[i], by_label[label]) for i, _, label in data}
    assert books.sha256() == hashlib.sha256(",".join(map(str, entries.ravel().tolist())).encode()).hexdigest()


def test_few_or_no_vectors(spark):
    df = spark.createDataFrame([(1, [1.0, 2.0], None), (None, [1.0, 2.0], None)], "vec_id long, embedding array<float>, label int")
    coded, books = vector_codes.compress_vectors(df, places=2)
    assert {tuple(r) for r in coded.collect()} == {(1, "0000", 0, 0), (None, "0000", 0, 0)}
    assert vector_codes.compress_vectors(df.limit(0))[0].isEmpty()
