"""Groups of near-equal texts: an exact Jaccard join on word n-grams as a blocked matrix product.

Texts are the rows and their distinct shingles (runs of words) the columns of a sparse 0/1 matrix;
its product with its own transpose holds the number of shingles that any two texts share. Only a
sliver of that product matters, and bounds that follow from set sizes find it without losing a link:

1. **Columns.** Incidences are dealt out by shingle, packed into arrays. A column with one text
   contributes nothing and ends there.
2. **Rows.** A linked text shares at least ``threshold`` of its shingles with one other text, so a
   row with fewer incidences left than that has no link and ends there too.
3. **Blocks.** Of the rest, linked texts also share one of their rarest few shingles (as many as
   may differ, plus one). Rows connected that way form a block, and blocks never link to each other.
4. **Product.** Each block's overlaps are accumulated column by column; size bounds discard pairs,
   as does a link that is already known. A large block is cut into tiles of bounded size.

Equal sets are one row of the matrix, however many texts have them. No step lists all pairs of a
group: only the links that hold a group together leave a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscope.llm.links import Groups, linked_groups
from ledgerscope.llm.stored import numbered, shuffle_parts, stored, unused_name
from ledgerscope.llm.words import hash_words, scramble, shingles, text_slices

#: Incidences that a partition gathers before it hands them on.
CHUNK = 3_000_000

#: Incidences that a range of shingles holds on average; one task works on one range.
RANGE = 2_000_000


def _signature(grams: np.ndarray) -> int:
    """One number per distinct set; 64 bits of a sum and a size that both depend on all members."""
    whole = scramble(grams).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(grams))
    return int(scramble(whole).view(np.int64)[0])


def _text_sets(batch: pa.RecordBatch, size: int) -> Iterator[np.ndarray]:
    for part in text_slices(batch):
        words, bounds = hash_words(part["text"])
        for begin, end in zip(bounds, bounds[1:]):
            yield shingles(words[begin:end], size)


def _pack(sorted_values: np.ndarray) -> bytes:
    """Sorted 64-bit values as differences, one plane per byte, so that high bytes compress away."""
    steps = np.diff(sorted_values, prepend=np.uint64(0))
    return np.ascontiguousarray(steps.view(np.uint8).reshape(-1, 8).T).tobytes()


def _unpack(data: bytes | pa.Buffer) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(np.uint64).ravel(), dtype=np.uint64)


def _incidences(size: int, buckets: int):
    """Distinct sets of a partition as packed (shingle, set) pairs, one row per range of shingles."""
    edges = (np.arange(1, buckets, dtype=np.float64) * (2.0**64 / buckets)).astype(np.uint64)

    def emit(sets: list[np.ndarray], signatures: list[int]) -> pa.RecordBatch:
        lengths = [len(s) for s in sets]
        grams = np.concatenate(sets)
        sets.clear()
        rows = np.repeat(np.arange(len(lengths), dtype=np.uint16), lengths)
        order = np.argsort(grams, kind="stable")
        grams, rows = grams[order], rows[order]
        del order
        cuts = [0, *np.searchsorted(grams, edges).tolist(), len(grams)]
        names, sizes = np.array(signatures, np.int64), np.array(lengths, np.int32)
        out = []
        for bucket, (a, b) in enumerate(zip(cuts, cuts[1:])):
            if a < b:
                used, places = np.unique(rows[a:b], return_inverse=True)
                out.append((bucket, _pack(grams[a:b]), places.astype(np.uint16).tobytes(), names[used].tobytes(), sizes[used].tobytes()))
        kinds = [pa.int32()] + [pa.binary()] * 4
        return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*out), kinds)], ["bucket", "grams", "places", "names", "sizes"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        sets, signatures, held = [], [], 0
        for batch in batches:
            for grams in _text_sets(batch, size):
                if not len(grams) or (name := _signature(grams)) in seen:
                    continue
                seen.add(name)
                sets.append(grams)
                signatures.append(name)
                held += len(grams)
                if held >= CHUNK or len(sets) >= 65_535:
                    yield emit(sets, signatures)
                    sets, signatures, held = [], [], 0
        if sets:
            yield emit(sets, signatures)

    return run


def _joined(table: pa.Table, column: str, kind: type) -> np.ndarray:
    """The numbers packed in all values of a binary column, end to end."""
    return np.concatenate([np.frombuffer(x.as_buffer(), kind) for x in table[column]])


def _shared_columns(table: pa.Table, parts: int) -> pa.Table:
    """The columns of one range of shingles that at least two different sets have.

    Sets are dealt out over ``parts``; everything for one of them is packed into one row.
    """
    names, sizes = _joined(table, "names", np.int64), _joined(table, "sizes", np.int32)
    held = pc.sum(pc.binary_length(table["places"])).as_py() // 2
    gram, place = np.empty(held, np.uint64), np.empty(held, np.int32)
    at = sets = 0
    for packed, places, used in zip(table["grams"], table["places"], table["names"]):
        here = np.frombuffer(places.as_buffer(), np.uint16)
        gram[at : at + len(here)] = _unpack(packed.as_buffer())
        place[at : at + len(here)] = here
        place[at : at + len(here)] += sets
        at, sets = at + len(here), sets + len(used.as_buffer()) // 8
    order = np.argsort(gram, kind="stable")
    gram = gram[order]
    shared = np.zeros(len(gram), bool)
    same = gram[1:] == gram[:-1]
    shared[1:] |= same
    shared[:-1] |= same
    order = order[shared]
    gram, place = gram[shared], place[order]
    name, n = names[place], sizes[place]
    order = np.lexsort((name, gram))
    gram, name, n = gram[order], name[order], n[order]
    # The same set may come from several partitions: it is one row of the matrix.
    fresh = np.ones(len(gram), bool)
    fresh[1:] = (gram[1:] != gram[:-1]) | (name[1:] != name[:-1])
    gram, name, n = gram[fresh], name[fresh], n[fresh]
    _, column, count = np.unique(gram, return_inverse=True, return_counts=True)
    count = count[column] if len(gram) else count
    gram, name, n, count = (x[count > 1] for x in (gram, name, n, count))
    part = name.view(np.uint64) % np.uint64(parts)
    order = np.lexsort((name, part))
    gram, name, n, count, part = gram[order], name[order], n[order], count[order], part[order].astype(np.int32)
    count = np.minimum(count, 2**31 - 1).astype(np.int32)
    cuts = np.r_[np.flatnonzero(np.r_[True, part[1:] != part[:-1]]), len(part)] if len(part) else [0]
    out = []
    for a, b in zip(cuts, cuts[1:]):
        begin = a + np.flatnonzero(np.r_[True, name[a + 1 : b] != name[a : b - 1]])
        held = np.diff(np.r_[begin, b]).astype(np.int32)
        out.append((int(part[a]), *(x.tobytes() for x in (name[begin], n[begin], held, gram[a:b], count[a:b]))))
    columns = zip(*out) if out else [()] * 6
    kinds = [pa.int32()] + [pa.binary()] * 5
    return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], ["part", "names", "sizes", "held", "grams", "counts"])


def _whole_rows(table: pa.Table, percent: int) -> pa.Table:
    """The rows of one part, put together from all ranges, that have enough shared columns to link."""
    name, n, held = _joined(table, "names", np.int64), _joined(table, "sizes", np.int32), _joined(table, "held", np.int32)
    gram, count = _joined(table, "grams", np.uint64), _joined(table, "counts", np.int32)
    starts = np.cumsum(held) - held
    order = np.argsort(name, kind="stable")
    firsts = np.flatnonzero(np.r_[True, name[order][1:] != name[order][:-1]])
    enough = np.add.reduceat(held[order], firsts) >= _least_overlap(n[order][firsts].astype(np.int64), percent)
    out = []
    for a, b in zip(firsts[enough], np.r_[firsts[1:], len(order)][enough]):
        pieces = [slice(starts[i], starts[i] + held[i]) for i in order[a:b]]
        packed = [b"".join(x[piece].tobytes() for piece in pieces) for x in (gram, count)]
        out.append((name[order[a]], n[order[a]], *packed))
    columns = zip(*out) if out else [()] * 4
    kinds = [pa.int64(), pa.int32(), pa.binary(), pa.binary()]
    return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], ["name", "n", "grams", "counts"])


def _least_overlap(n: np.ndarray | int, percent: int):
    """Shingles that a set of ``n`` shares with any set it links to, at the least."""
    return -(-n * percent // 100)


def _rare_columns(percent: int):
    """Each row's rarest columns: as many as it may miss of another row's, plus one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, columns = [], []
            for name, n, grams, counts in zip(*(batch[c].to_pylist() for c in ("name", "n", "grams", "counts"))):
                gram = np.frombuffer(grams, np.uint64)
                count = np.frombuffer(counts, np.int32)
                spare = len(gram) - _least_overlap(n, percent) + 1
                columns.append(gram[np.lexsort((gram, count))[:spare]])
                nodes.append(np.full(len(columns[-1]), name))
            if nodes:
                yield pa.record_batch(
                    [pa.array(np.concatenate(nodes), pa.int64()), pa.array(np.concatenate(columns).view(np.int64), pa.int64())],
                    ["name", "gram"],
                )

    return run


def _tile_links(percent: int):
    """Links within one tile of the product, as few as connect its groups.

    Rows come with a ``label``: those of one label are known to be connected. Side 0 meets all
    rows, side 1 only those of side 0.
    """

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("n", "ascending"), ("name", "ascending")])
        name, label, n, side = (table[c].to_numpy() for c in ("name", "label", "n", "side"))
        sets = [np.frombuffer(g, np.uint64) for g in table["grams"].to_pylist()]
        lengths = np.array([len(s) for s in sets])
        row = np.repeat(np.arange(len(sets)), lengths)
        _, column = np.unique(np.concatenate(sets), return_inverse=True)
        by_column = np.argsort(column, kind="stable")
        members, starts = row[by_column], np.r_[0, np.cumsum(np.bincount(column))]
        ends_of_row = np.cumsum(lengths)
        groups, found = Groups(), []
        roots = label.copy()
        for i in range(len(sets)):
            least = np.searchsorted(n[: i + 1], _least_overlap(n[i], percent))
            if least >= i or not (roots[least:i] != roots[i]).any():
                continue
            mine = column[ends_of_row[i] - lengths[i] : ends_of_row[i]]
            posts = np.concatenate([members[starts[c] : starts[c + 1]] for c in mine])
            overlap = np.bincount(posts, minlength=len(sets))[least:i]
            near = np.flatnonzero((100 * overlap >= percent * (n[least:i] + n[i] - overlap)) & (overlap > 0)) + least
            if side[i]:
                near = near[side[near] == 0]
            for j in near.tolist():
                if roots[j] != roots[i]:
                    found.append((name[j], name[i]))
                    groups.join(int(roots[i]), int(roots[j]))
                    a, b = roots[i], roots[j]
                    roots[roots == max(a, b)] = min(a, b)
        a, b = zip(*found) if found else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return run


def _block_links(rows: DataFrame, percent: int, tile_rows: int) -> DataFrame:
    """Links that connect the rows of each block (``name``, ``n``, ``grams``, ``block``)."""
    parts = shuffle_parts(rows)
    kind = "a long, b long"
    sizes = rows.groupBy("block").agg(F.count(F.lit(1)).alias("rows"))
    tiled = rows.join(stored(sizes), "block").withColumn("tiles", F.ceil(F.col("rows") / tile_rows).cast("int"))
    tiled = tiled.withColumn("label", F.col("name")).withColumn("side", F.lit(0))
    found = None
    large = tiled.where("tiles > 1")
    draws = 1 if large.isEmpty() else 3
    for draw in range(draws):
        # Each draw deals a large block out anew, so its groups connect across tiles.
        tile = F.pmod(F.xxhash64("name", F.lit(draw)), F.col("tiles"))
        dealt = (tiled if draw == 0 else large).withColumn("tile", tile)
        links = dealt.repartition(parts, "block", "tile").groupBy("block", "tile").applyInArrow(_tile_links(percent), kind)
        found = links if found is None else found.unionByName(links)
    if draws == 1:
        return found
    found = stored(found)
    # What a large block's main group has not taken in meets all of the block's rows, tile by tile.
    groups = linked_groups(found).select(F.col("node").alias("name"), "root")
    named = large.join(groups, "name", "left").withColumn("label", F.coalesce("root", "name")).drop("root")
    named = stored(named)
    counted = named.groupBy("block", "label").agg(F.count(F.lit(1)).alias("n"))
    main = counted.groupBy("block").agg(F.max(F.struct("n", "label")).alias("m")).select("block", F.col("m.label").alias("main"))
    marked = stored(named.join(main, "block"))
    outside = marked.where("label <> main")
    outer = F.pmod(F.xxhash64("name", F.lit(-1)), F.col("tiles"))
    inner = F.pmod(F.xxhash64("name", F.lit(-2)), F.col("tiles"))
    need = stored(outside.withColumn("outer", outer).select("block", "outer").distinct())
    left = outside.withColumn("outer", outer).withColumn("tile", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
    right = marked.withColumn("tile", inner).join(need, "block").withColumn("side", F.lit(1))
    columns = ["block", "outer", "tile", "name", "label", "n", "grams", "side"]
    cross = left.select(*columns).unionByName(right.select(*columns))
    more = cross.repartition(parts, "block", "outer", "tile").groupBy("block", "outer", "tile")
    return found.unionByName(more.applyInArrow(_tile_links(percent), kind))


def _set_names(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [(len(g), _signature(g) if len(g) else None) for g in _text_sets(batch, size)]
            n, names = zip(*sets) if sets else ((), ())
            yield pa.record_batch(
                [batch["row_no"], batch["id"], pa.array(n, pa.int64()), pa.array(names, pa.int64())],
                ["row_no", "id", "n_shingles", "name"],
            )

    return run


def near_duplicate_groups(
    docs: DataFrame,
    size: int = 5,
    percent: int = 80,
    id_column: str = "doc_id",
    text_column: str = "text",
    tile_rows: int = 4000,
) -> DataFrame:
    """The group of every row of ``docs`` (a stored table) under links of near-equal texts.

    Two texts link when 100 * shared >= percent * all distinct shingles of ``size`` words. Returns
    ``row_no``, ``id``, ``n_shingles``, ``component_id`` (the smallest id that links reach, its own
    included) and ``kept`` (one row of each group: the smallest id, then the first row).

    A text with fewer than ``size`` words is one shingle; a null, empty or blank text has none,
    links with nothing and is kept. Equal texts link, so repeated rows share a group. Null ids come
    last in the order. ``tile_rows`` bounds the rows of a tile of the product, not the result.
    """
    parts = shuffle_parts(docs)
    rows = numbered(docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")))
    sets = stored(rows.mapInArrow(_set_names(size), "row_no long, id long, n_shingles long, name long"))
    total = sets.agg(F.sum("n_shingles")).first()[0] or 0
    buckets = max(parts, -(-total // RANGE))

    packed = rows.select("text").mapInArrow(
        _incidences(size, buckets), "bucket int, grams binary, places binary, names binary, sizes binary"
    )
    columns = packed.repartition(buckets, "bucket").groupBy("bucket").applyInArrow(
        lambda table: _shared_columns(table, buckets),
        "part int, names binary, sizes binary, held binary, grams binary, counts binary",
    )
    matrix = columns.repartition(buckets, "part").groupBy("part").applyInArrow(
        lambda table: _whole_rows(table, percent), "name long, n int, grams binary, counts binary"
    )
    matrix = stored(matrix)
    rare = stored(matrix.mapInArrow(_rare_columns(percent), "name long, gram long"))
    first = rare.groupBy("gram").agg(F.min("name").alias("a"), F.max("name").alias("b")).where("a <> b")
    reach = rare.join(stored(first.select("gram", "a")), "gram").select("a", F.col("name").alias("b"))
    blocks = linked_groups(reach).select(F.col("node").alias("name"), F.col("root").alias("block"))
    links = _block_links(matrix.select("name", "n", "grams").join(blocks, "name"), percent, tile_rows)
    groups = linked_groups(links).select(F.col("node").alias("name"), F.col("root").alias("linked"))

    order = F.struct(F.col("id").isNull().alias("last"), F.col("id").alias("id"), F.col("row_no").alias("row_no"))
    best = sets.where("name IS NOT NULL").groupBy("name").agg(F.min(order).alias("best"), F.count(F.lit(1)).alias("n"))
    best = stored(best.join(groups, "name", "left"))
    whole = best.where("linked IS NOT NULL").groupBy("linked").agg(F.min("best").alias("top"))
    grouped = best.where("n > 1 OR linked IS NOT NULL").join(stored(whole), "linked", "left")
    grouped = stored(grouped.select("name", F.coalesce("top", "best").alias("best")))
    return sets.join(grouped, "name", "left").select(
        "row_no",
        "id",
        "n_shingles",
        F.when(F.col("best").isNull(), F.col("id")).otherwise(F.col("best.id")).alias("component_id"),
        F.coalesce(F.col("best.row_no") == F.col("row_no"), F.lit(True)).alias("kept"),
    )


def without_near_duplicates(
    docs: DataFrame, size: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``docs`` (a stored table) with one row of each group of near-equal texts, columns unchanged."""
    groups = near_duplicate_groups(docs, size, percent, id_column, text_column)
    kept = groups.where("kept").select(F.col("row_no").alias("_kept_row"))
    row, kept_row = unused_name(docs, "row"), unused_name(docs, "kept_row")
    kept = kept.withColumnRenamed("_kept_row", kept_row)
    return numbered(docs, row).join(kept, F.col(row) == F.col(kept_row), "left_semi").drop(row)
