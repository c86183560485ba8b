"""Contract families against a comparison of all pairs."""

from __future__ import annotations

import random
from itertools import combinations

import pandas as pd
import pytest

from ledgerscope import jobs
from ledgerscope.operators.graph import connected_components
from ledgerscope.operators.similar_sets import similar_set_links
from tests.conftest import data_dir


def groups_of(sets: dict[str, frozenset], percent: int) -> dict[str, str]:
    parent = {k: k for k in sets}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in combinations(sorted(sets), 2):
        shared = len(sets[a] & sets[b])
        if shared and 100 * shared >= percent * len(sets[a] | sets[b]):
            low, high = sorted((find(a), find(b)))
            parent[high] = low
    return {k: find(k) for k in sets}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_families_match_all_pairs(spark, tables):
    table = pd.read_parquet(data_dir() / tables / "chain_contracts.parquet")
    sets = {}
    for address, functions in zip(table.address, table.function_sighashes):
        own = frozenset(f for f in (functions if functions is not None else ()) if f is not None)
        sets[address] = sets.get(address, frozenset()) | own
    want = groups_of(sets, 80)
    sizes = pd.Series(want).value_counts()
    found = {r.address: (r.family, r.family_size) for r in jobs.contract_families(spark, str(data_dir() / tables)).collect()}
    assert found == {a: (f, sizes[f]) for a, f in want.items()}


@pytest.mark.parametrize("percent,tile_rows", [(80, 1000), (60, 7)])
def test_links_connect_similar_sets(spark, percent, tile_rows):
    """Variants of a few templates that all share two common functions, in tiles and without."""
    rng = random.Random(1)
    templates = [[f"f{rng.randrange(300)}" for _ in range(rng.randint(1, 25))] + ["transfer", "owner"] for _ in range(12)]
    sets = {}
    for i in range(250):
        own = set(rng.choice(templates))
        own ^= {f"f{rng.randrange(300)}" for _ in range(rng.randrange(4))}
        sets[f"c{i:03d}"] = frozenset(own)
    df = spark.createDataFrame([(k, sorted(v)) for k, v in sets.items()] + [("none", [])], "id string, items array<string>")
    found = connected_components(similar_set_links(df, percent, tile_rows), df.selectExpr("id AS node"))
    assert {r.node: r.label for r in found.collect()} == groups_of(sets, percent) | {"none": "none"}
