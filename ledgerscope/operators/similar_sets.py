"""Links between similar sets (Jaccard similarity), by prefix filtering.

Items are put in one order, rare ones first. Two sets that share enough items also share one of the
first few items of each, so only sets that meet under such an item are compared. Sets under one item
are parted further by size, since similar sets have similar sizes, and a large group is cut into
tiles that are compared pair by pair in tasks of their own.

A task returns links that connect the similar sets it saw, one per set, never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscope.operators.joins import maybe_broadcast

#: At most so many items count as common; their frequencies are broadcast.
MOST_COMMON_ITEMS = 100_000

_KEY = ["item", "band", "low", "high"]


def _rare_first(sets: DataFrame) -> DataFrame:
    """``sets`` with ``items`` in one order for all sets: rare items, then common ones by frequency."""
    items = sets.select("id", F.explode("items").alias("item"))
    total = sets.agg(F.sum(F.size("items"))).first()[0] or 0
    usual = max(100, total // MOST_COMMON_ITEMS)
    common = items.groupBy("item").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > usual)
    ranked = F.struct(F.coalesce("n", F.lit(0)).alias("n"), "item")
    ordered = items.join(F.broadcast(common), "item", "left").groupBy("id")
    return ordered.agg(F.array_sort(F.collect_list(ranked)).alias("ranked")).select("id", F.col("ranked.item").alias("items"))


def _groups_of_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Sorted rows cut where the key changes."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        keys = list(zip(*(batch[c].to_pylist() for c in _KEY)))
        start = 0
        for at, key in enumerate(keys):
            if key != last:
                held.append(batch.slice(start, at - start))
                if last is not None:
                    yield pa.Table.from_batches(held)
                held, start, last = [], at, key
        held.append(batch.slice(start))
    if last is not None:
        yield pa.Table.from_batches(held)


def _connected(alike: np.ndarray) -> Iterator[tuple[int, int]]:
    """(first, other) for the rows of a symmetric matrix that are connected with each other."""
    waiting = np.ones(len(alike), bool)
    while waiting.any():
        first = int(waiting.argmax())
        waiting[first] = False
        new = np.array([first])
        while len(new):
            new = np.flatnonzero(alike[new].any(0) & waiting)
            waiting[new] = False
            yield from ((first, int(x)) for x in new)


def _links_of_group(rows: pa.Table, percent: int) -> Iterator[tuple[str, str]]:
    """Links within a tile, or between two tiles; sets from the size band below meet only those of this band."""
    tile, home = rows["tile"].to_numpy(), rows["home"].to_numpy(zero_copy_only=False)
    items = rows["items"].combine_chunks()
    sizes = items.value_lengths().to_numpy()
    codes = items.flatten().dictionary_encode()
    holds = np.zeros((len(rows), len(codes.dictionary)), np.float32)
    holds[np.repeat(np.arange(len(rows)), sizes), codes.indices.to_numpy()] = 1
    shared = holds @ holds.T
    alike = 100 * shared >= percent * (sizes[:, None] + sizes[None] - shared)
    alike &= home[:, None] | home[None]
    if rows["low"][0].as_py() != rows["high"][0].as_py():
        alike &= tile[:, None] != tile[None]
    ids = rows["id"].to_pylist()
    return ((ids[a], ids[b]) for a, b in _connected(alike))


def similar_set_links(sets: DataFrame, percent: int = 80, tile_rows: int = 1000) -> DataFrame:
    """Links (a, b) that connect all sets with ``100 * shared >= percent * either``.

    ``sets`` has one row per ``id`` (string) with its distinct ``items`` (strings); sets without items
    are linked with nothing. Following the links from a set leads to the same sets as following all
    pairs of similar sets would.
    """
    ordered = _rare_first(sets.where(F.size("items") > 0))
    size = F.size("items")
    first_items = F.slice("items", F.lit(1), size - F.ceil(size * percent / 100).cast("int") + 1)
    # Bands are a little wider than the largest ratio of sizes, so similar sets are at most one apart.
    band = F.floor(F.log(size.cast("double")) / math.log(100.1 / percent)).cast("int")
    rows = ordered.select("id", "items", band.alias("own_band"), F.explode(first_items).alias("item"))
    rows = rows.withColumn("home", F.explode(F.array(F.lit(True), F.lit(False))))
    rows = rows.withColumn("band", F.when(F.col("home"), F.col("own_band")).otherwise(F.col("own_band") + 1))
    crowded = rows.groupBy("item", "band").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > tile_rows)
    tiles = crowded.select("item", "band", F.ceil(F.col("n") / tile_rows).cast("int").alias("tiles"))
    dealt = rows.join(maybe_broadcast(tiles), ["item", "band"], "left").withColumn("tiles", F.coalesce("tiles", F.lit(1)))
    dealt = dealt.withColumn("tile", F.pmod(F.xxhash64("id"), "tiles").cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    dealt = dealt.withColumns({"low": F.least("tile", "other"), "high": F.greatest("tile", "other")})

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups_of_rows(batches):
            found = list(_links_of_group(group, percent)) if len(group) > 1 else []
            if found:
                a, b = zip(*found)
                yield pa.record_batch([pa.array(a, pa.string()), pa.array(b, pa.string())], ["a", "b"])

    in_order = dealt.repartition(*_KEY).sortWithinPartitions(*_KEY)
    return in_order.select(*_KEY, "tile", "home", "id", "items").mapInArrow(links, "a string, b string").distinct()
