"""Short codes for long vectors (product quantisation), learned by Lloyd's algorithm on active entries.

A vector is cut into equal parts. Each part is replaced by the number of the nearest entry in the
codebook of its place, so 64 numbers become 16 bytes. A round assigns all parts to their nearest
entries and then moves each entry to the mean of its parts.

Few entries still move in later rounds. Each row therefore keeps its parts' assigned entries and
exact distances. A part whose entry stayed where it was is compared with the moved entries only,
since no other distance can have changed; a part whose entry moved is compared with all. Of equally
near entries the one with the lower number wins, as in a full search.

All arithmetic is in whole numbers, so results do not depend on how rows are spread over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerscope.llm.stored import stored
from ledgerscope.operators.joins import maybe_broadcast

#: Whole-number components stay below this, so that squared distances and sums fit 64 bits.
LARGEST = 1 << 27

_STATE = "id long, label string, whole binary, entry binary, distance binary"


@dataclass(frozen=True)
class Codebooks:
    """``entries[place, number]`` is an entry; ``moved`` tells which changed in the last round."""

    entries: np.ndarray
    moved: np.ndarray

    def sha256(self) -> str:
        """Digest of all components as decimal text, by place, entry and position within the part."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def usable(vector: Column) -> Column:
    """True for a vector without null, infinite or undefined components."""
    fine = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return F.coalesce(fine, F.lit(False))


def whole_numbers(vectors: np.ndarray, scale: int) -> np.ndarray:
    """``floor(scale * x)`` of every component."""
    out = np.floor(vectors * scale)
    if out.size and np.abs(out).max() >= LARGEST:
        raise ValueError(f"components of {LARGEST // scale} and more cannot be coded; scale the vectors down")
    return out.astype(np.int64)


def _distances(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances of all parts (n, d) to all entries (k, d)."""
    out = np.zeros((len(parts), len(entries)), np.int64)
    for j in range(parts.shape[1]):
        out += (parts[:, j, None] - entries[None, :, j]) ** 2
    return out


def assign(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry of each part and the distance to it, after comparison with all entries."""
    far = _distances(parts, entries)
    best = far.argmin(1)
    return best, far[np.arange(len(parts)), best]


def reassign(
    parts: np.ndarray, entries: np.ndarray, moved: np.ndarray, best: np.ndarray, distance: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The same after some entries moved, given each part's former entry and distance."""
    best, distance = best.copy(), distance.copy()
    lost = moved[best]
    best[lost], distance[lost] = assign(parts[lost], entries)
    active = np.flatnonzero(moved)
    stayed = np.flatnonzero(~lost)
    if len(active) and len(stayed):
        near, far = assign(parts[stayed], entries[active])
        near = active[near]
        better = (far < distance[stayed]) | ((far == distance[stayed]) & (near < best[stayed]))
        best[stayed[better]], distance[stayed[better]] = near[better], far[better]
    return best, distance


def _matrix(column: pa.Array, kind: str, width: int) -> np.ndarray:
    """Binary values of equal length as the rows of a matrix."""
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), width)


def _binary(matrix: np.ndarray, kind: str) -> pa.Array:
    return pa.array([row.tobytes() for row in matrix.astype(kind)], pa.binary())


def _assigned(df: DataFrame, books: Codebooks, scale: int | None = None) -> DataFrame:
    """Rows with their nearest entries: of new vectors if ``scale`` is given, else of assigned rows."""
    places, _, width = books.entries.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            if scale is None:
                whole = _matrix(batch["whole"], "<i4", places * width).astype(np.int64)
                entry = _matrix(batch["entry"], "u1", places).astype(np.int64)
                distance = _matrix(batch["distance"], "<i8", places).astype(np.int64)
            else:
                flat = batch["vector"].flatten().to_numpy(zero_copy_only=False).astype(np.float64)
                whole = whole_numbers(flat, scale).reshape(len(batch), places * width)
                entry, distance = np.zeros((2, len(batch), places), np.int64)
            for p in range(places):
                parts, entries = whole[:, p * width : (p + 1) * width], books.entries[p]
                if scale is None:
                    found = reassign(parts, entries, books.moved[p], entry[:, p], distance[:, p])
                else:
                    found = assign(parts, entries)
                entry[:, p], distance[:, p] = found
            columns = [_binary(whole, "<i4"), _binary(entry, "u1"), _binary(distance, "<i8")]
            yield pa.record_batch([batch["id"], batch["label"], *columns], ["id", "label", "whole", "entry", "distance"])

    return df.mapInArrow(run, _STATE)


def _moved_to_means(rows: DataFrame, books: Codebooks) -> Codebooks:
    """Codebooks whose entries are the means, rounded down, of the parts assigned to them.

    Every task sends one row per entry in use. The driver gets as many rows as there are entries.
    """
    places, size, width = books.entries.shape
    names = ["place", "number", "n", *[f"sum_{j}" for j in range(width)]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((places * size, width + 1), np.int64)
        for batch in batches:
            whole = _matrix(batch["whole"], "<i4", places * width).astype(np.int64)
            entry = _matrix(batch["entry"], "u1", places).astype(np.int64) + np.arange(places) * size
            np.add.at(total[:, 0], entry.ravel(), 1)
            np.add.at(total[:, 1:], entry.ravel(), whole.reshape(-1, width))
        used = np.flatnonzero(total[:, 0])
        columns = [used // size, used % size, *total[used].T]
        yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], names)

    sums = rows.mapInArrow(run, ", ".join(f"{c} long" for c in names))
    means = sums.groupBy("place", "number").agg(*[F.sum(c).alias(c) for c in names[2:]])
    entries = books.entries.copy()
    for place, number, n, *total in means.collect():
        entries[place, number] = [x // n for x in total]
    return Codebooks(entries, (entries != books.entries).any(2))


def _codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        codes = [entry.hex() for entry in batch["entry"].to_pylist()]
        errors = [int(np.frombuffer(d, "<i8").sum()) for d in batch["distance"].to_pylist()]
        columns = [batch["id"], batch["label"], pa.array(codes, pa.string()), pa.array(errors, pa.int64())]
        yield pa.record_batch(columns, ["id", "label", "code", "error"])


def compress_vectors(
    df: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
    places: int = 16,
    entries: int = 64,
    rounds: int = 2,
    scale: int = 256,
) -> tuple[DataFrame, Codebooks]:
    """The code of every vector, and the codebooks to read the codes with.

    Components become ``floor(scale * x)``. Codebooks start as the parts of the ``entries`` (at most
    256) vectors with the smallest ids. Returned columns: ``id``, ``code`` (two hexadecimal digits a
    part), ``error`` (squared distance between the vector and its code's entries) and
    ``label_error`` (the errors of all rows with the same label added up, null labels together).

    Rows are left out if their vector is null, holds a null or non-finite component, or is not as
    long as the one with the smallest id. Repeated ids and rows are coded each; a null id comes last.
    With fewer vectors than entries, codebooks are smaller. Without vectors the result is empty.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code has one byte a part, so a codebook holds 1 to 256 entries")
    fine = df.where(usable(F.col(vector_column))).select(
        F.col(id_column).cast("long").alias("id"),
        F.col(label_column).cast("string").alias("label"),
        F.col(vector_column).cast("array<double>").alias("vector"),
    )
    first = fine.orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).collect()
    length = len(first[0].vector) if first else places
    if length % places or not length:
        raise ValueError(f"vectors of {length} components cannot be cut into {places} equal parts")
    start = whole_numbers(np.array([r.vector for r in first if len(r.vector) == length]).reshape(-1, length), scale)
    start = start.reshape(-1, places, length // places).transpose(1, 0, 2).copy()
    books = Codebooks(start, np.ones(start.shape[:2], bool))
    rows = stored(_assigned(fine.where(F.size("vector") == length), books, scale))
    for n in range(rounds):
        books = _moved_to_means(rows, books)
        rows = _assigned(rows, books)
        if n < rounds - 1:
            rows = stored(rows)
    coded = stored(rows.mapInArrow(_codes, "id long, label string, code string, error long"))
    by_label = coded.groupBy("label").agg(F.sum("error").alias("label_error"))
    by_label = maybe_broadcast(by_label.withColumnRenamed("label", "same_label"))
    joined = coded.join(by_label, F.col("label").eqNullSafe(F.col("same_label")))
    return joined.select("id", "code", "error", "label_error"), books
