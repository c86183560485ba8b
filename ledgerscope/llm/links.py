"""Groups of linked records (connected components) by contraction inside partitions.

Each partition reduces the links it holds to stars around the smallest id of each local group.
A record that several partitions put under different centres links those centres, and only such
links go into the next round, so the graph shrinks to less than half each time and no task ever
holds more than its share of links. Ids are 64-bit integers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscope.llm.stored import stored


class Groups:
    """Disjoint sets of integers, each known by its smallest member."""

    def __init__(self) -> None:
        self.parent: dict[int, int] = {}

    def find(self, x: int) -> int:
        parent = self.parent
        root = parent.setdefault(x, x)
        while parent[root] != root:
            root = parent[root]
        while parent[x] != root:
            parent[x], x = root, parent[x]
        return root

    def join(self, a: int, b: int) -> None:
        a, b = self.find(a), self.find(b)
        if a != b:
            self.parent[max(a, b)] = min(a, b)

    def stars(self) -> pa.RecordBatch:
        nodes = list(self.parent)
        roots = [self.find(x) for x in nodes]
        return pa.record_batch([pa.array(nodes, pa.int64()), pa.array(roots, pa.int64())], ["node", "root"])


def _local_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    groups = Groups()
    for batch in batches:
        links = np.unique(np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()], 1), axis=0)
        for a, b in links.tolist():
            groups.join(a, b)
    yield groups.stars()


def linked_groups(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every id in ``links`` (columns a, b): root is its group's smallest id."""
    levels: list[DataFrame] = []
    links = links.where("a IS NOT NULL AND b IS NOT NULL").select("a", "b")
    while True:
        stars = stored(links.mapInArrow(_local_stars, "node long, root long"))
        best = stored(stars.groupBy("node").agg(F.min("root").alias("root"), F.max("root").alias("last")))
        levels.append(best.select("node", "root"))
        split = best.where("root <> last").select("node", F.col("root").alias("b"))
        if split.isEmpty():
            break
        links = stars.join(split, "node").where("root <> b").select(F.col("root").alias("a"), "b").distinct()
    out = levels.pop()
    while levels:
        up = out.select(F.col("node").alias("root"), F.col("root").alias("top"))
        out = levels.pop().join(up, "root", "left").select("node", F.coalesce("top", "root").alias("root"))
        out = stored(out)
    return out
