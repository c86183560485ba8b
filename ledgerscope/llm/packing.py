"""Packing tokenised documents into training sequences of a fixed length, by repeated patterns.

Only the histogram of piece lengths matters for how to pack, and it has at most one entry per
length. Patterns of one to three lengths that fill a sequence are enumerated; non-negative least
squares fits how often to repeat each so that together they use up the histogram. The counts are
rounded down, and what is left is packed best-fit, longest piece first, again on counts.

The plan is a short table of ranges: pieces number r to r + k of a length go to sequences s to
s + k at an offset. Pieces are numbered within their length by adding up partition counts, and each
looks up its place, so no task sees more than its own pieces.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerscope.llm.stored import numbered, stored

#: Bytes of text chunks and their ids that a worker remembers since the last renewal. Those of the
#: time before are kept as long again, and longer if they are met.
CACHED_BYTES = 64 << 20

#: Memory that an entry takes besides its text and ids.
_ENTRY = 160

_MARKS = b".,;:!?%$#*&|)"


class TextIds:
    """Token ids of texts, as little-endian 32-bit bytes, for tokenizers that drop white space.

    Such a tokenizer never joins text across ASCII white space, so the ids of a text are those of
    its chunks in order, and repeated chunks need no second look. New chunks are encoded together,
    with a special token between them to tell their ids apart.
    """

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        added = self.tokenizer.get_added_tokens_decoder()
        self.mark_id, mark = max((i, t.content) for i, t in added.items() if t.special)
        self.mark = mark.encode()
        self.odd = [t.content.encode()[:2] for t in added.values()]
        self.lower = self.encode(b"AZ").tolist() == self.encode(b"az").tolist()
        self.whole_words = self.tokenizer.pre_tokenizer.pre_tokenize_str("az") == [("az", (0, 2))]
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}
        self.held = 0

    def encode(self, text: bytes) -> np.ndarray:
        return np.array(self.tokenizer.encode(text.decode(), add_special_tokens=False).ids, "<u4")

    def learn(self, chunks: list[bytes]) -> None:
        ids = self.encode(self.mark.join(chunks))
        ends = [*np.flatnonzero(ids == self.mark_id).tolist(), len(ids)]
        begins = [0, *(e + 1 for e in ends[:-1])]
        self.known.update((c, ids[a:b].tobytes()) for c, a, b in zip(chunks, begins, ends))

    def meet(self, chunks: set[bytes]) -> None:
        """Remember the ids of ``chunks``; a word and the marks after it are encoded apart."""
        if self.held > CACHED_BYTES:
            self.known, self.older, self.held = {}, self.known, 0
        missing = chunks.difference(self.known)
        self.held += sum(map(len, missing)) * 2 + _ENTRY * len(missing)
        again = {chunk for chunk in missing if chunk in self.older}
        self.known.update([(chunk, self.older[chunk]) for chunk in again])
        cut = {}
        for chunk in missing - again:
            word = chunk.rstrip(_MARKS)
            cut[chunk] = (word, chunk[len(word) :]) if word and word.decode()[-1].isalnum() else (chunk, b"")
        new = {part for parts in cut.values() for part in parts if part}.difference(self.known)
        known = self.known
        if self.lower and self.whole_words:  # such words reach the model as they are
            plain = [w for w in new if w.isalpha()]
            tokenize = self.tokenizer.model.tokenize
            known.update([(w, np.array([t.id for t in tokenize(w.decode())], "<u4").tobytes()) for w in plain])
            new.difference_update(plain)
        if new:
            self.learn(list(new))
        known[b""] = b""
        known.update([(chunk, known[word] + known[marks]) for chunk, (word, marks) in cut.items()])

    def of_batch(self, texts: list[bytes]) -> Iterator[bytes]:
        """The ids of each text."""
        for text in texts:
            if any(o in text for o in self.odd):  # may hold the text of a special token
                yield self.encode(text).tobytes()
                continue
            chunks = text.lower().split() if self.lower else text.split()
            try:
                yield b"".join(map(self.known.__getitem__, chunks))
            except KeyError:
                self.meet(set(chunks))
                yield b"".join(map(self.known.__getitem__, chunks))


@lru_cache(maxsize=2)
def text_ids(path: str) -> TextIds:
    """One tokenizer, with what it remembers, for all tasks of a Python worker."""
    return TextIds(path)


def _pieces(tokenizer_file: str, length: int, end_id: int):
    """Pieces of every document, with the piece's number among those of its length here."""
    end = np.array([end_id], "<u4").tobytes()
    names = ["row_no", "id", "piece", "start", "length", "ids_crc32", "nth"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, seen = text_ids(tokenizer_file), np.zeros(length + 1, np.int64)
        for batch in batches:
            out = []
            found = ids_of.of_batch(batch["text"].to_pylist())
            for row, name, ids in zip(batch["row_no"].to_pylist(), batch["id"].to_pylist(), found):
                ids = memoryview(ids + end)
                for piece, at in enumerate(range(0, len(ids), 4 * length)):
                    part = ids[at : at + 4 * length]
                    n = len(part) // 4
                    out.append((row, name, piece, at // 4, n, zlib.crc32(part), int(seen[n])))
                    seen[n] += 1
            columns = zip(*out) if out else [()] * len(names)
            yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], names)

    return run


def filling_patterns(lengths: np.ndarray, size: int) -> np.ndarray:
    """Rows of up to three lengths, longest first, zeros after, that fill ``size`` exactly.

    Triples take each length with partners spread evenly over the lengths that occur, so there
    are at most a few thousand patterns whatever the histogram.
    """
    have = np.zeros(size + 1, bool)
    have[lengths] = True
    found = {(size, 0, 0)} if have[size] else set()
    present = np.flatnonzero(have)
    for a in present.tolist():
        b = size - a
        if 0 < b <= a and have[b]:
            found.add((a, b, 0))
        for b in present[:: max(1, len(present) // 12)].tolist():
            c = size - a - b
            if c > 0 and have[c]:
                found.add(tuple(sorted((a, b, c), reverse=True)))
    return np.array(sorted(found), np.int64).reshape(-1, 3)


def fit_counts(patterns: np.ndarray, histogram: np.ndarray, steps: int = 400) -> np.ndarray:
    """Non-negative repeat counts whose lengths come closest to ``histogram`` in least squares.

    Accelerated projected gradient; each pattern touches three lengths, so a step is two gathers.
    """
    x = y = np.zeros(len(patterns))
    if not len(patterns):
        return x
    used = np.where(patterns > 0, 1.0, 0.0)
    touch = np.bincount(patterns.ravel(), used.ravel(), len(histogram))
    rate = 1.0 / (3.0 * max(1.0, touch.max()))
    momentum = 1.0
    for _ in range(steps):
        miss = np.bincount(patterns.ravel(), (used * y[:, None]).ravel(), len(histogram)) - histogram
        new = np.maximum(0.0, y - rate * (used * miss[patterns]).sum(1))
        faster = (1 + np.sqrt(1 + 4 * momentum * momentum)) / 2
        y = new + (momentum - 1) / faster * (new - x)
        x, momentum = new, faster
    return x


def packing_plan(histogram: np.ndarray) -> list[tuple[int, int, int, int, int, int]]:
    """Where the pieces of each length go, given how many there are of each.

    Returns ranges (length, first piece, pieces, first sequence, pieces side by side, offset).
    """
    size, left = len(histogram) - 1, histogram.astype(np.int64).copy()
    taken, plan, sequence = np.zeros_like(left), [], 0

    def place(pattern: list[tuple[int, int]], times: int) -> None:
        nonlocal sequence
        offset = 0
        for length, side in pattern:
            plan.append((length, int(taken[length]), times * side, sequence, side, offset))
            taken[length] += times * side
            left[length] -= times * side
            offset += side * length
        sequence += times

    patterns = filling_patterns(np.flatnonzero(left), size)
    counts = fit_counts(patterns, left.astype(float))
    for i in np.argsort(-counts, kind="stable").tolist():
        lengths, sides = np.unique(patterns[i][patterns[i] > 0], return_counts=True)
        times = min(int(counts[i]), int((left[lengths] // sides).min()))
        if times > 0:
            place(list(zip(lengths.tolist(), sides.tolist())), times)
    while left.any():
        longest = int(np.flatnonzero(left)[-1])
        pattern, room, spare = [(longest, 1)], size - longest, left.copy()
        spare[longest] -= 1
        while room and (fits := np.flatnonzero(spare[1 : room + 1])).size:
            best = int(fits[-1]) + 1
            side = int(min(spare[best], room // best))
            pattern.append((best, side))
            spare[best] -= side
            room -= side * best
        merged: dict[int, int] = {}
        for length, side in pattern:
            merged[length] = merged.get(length, 0) + side
        place(list(merged.items()), int(min(left[k] // v for k, v in merged.items())))
    return plan


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    length: int = 2048,
    end_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Pieces of all documents of ``docs`` with their place in sequences of ``length`` tokens.

    A document is its ids and then ``end_id``; only one longer than ``length`` is cut, into pieces
    of that length. Returns ``row_no``, ``id``, ``piece``, ``start``, ``length``, ``ids_crc32``,
    ``sequence_id`` and ``offset``. Every row has at least one piece: a null or empty text is the
    end id alone. Repeated rows and ids are packed each time they occur; ``row_no`` tells them
    apart. ``tokenizer_file`` is a ``tokenizers`` file whose tokenizer drops white space.
    """
    text = F.coalesce(F.col(text_column), F.lit("")).cast("binary").alias("text")
    rows = numbered(docs.select(F.col(id_column).cast("long").alias("id"), text))
    kinds = "row_no long, id long, piece long, start long, length long, ids_crc32 long, nth long"
    pieces = stored(rows.mapInArrow(_pieces(tokenizer_file, length, end_id), kinds)).withColumn(
        "part", F.shiftright("row_no", 33)
    )
    per_part = stored(pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("n")))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = per_part.select("part", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))

    histogram = np.zeros(length + 1, np.int64)
    for row in per_part.groupBy("length").agg(F.sum("n").alias("n")).collect():
        histogram[row["length"]] = row["n"]
    plan = docs.sparkSession.createDataFrame(
        packing_plan(histogram),
        "length long, from_piece long, pieces long, from_sequence long, side long, from_offset long",
    )
    ranked = pieces.join(firsts, ["part", "length"]).withColumn("rank", F.col("first") + F.col("nth"))
    at = F.col("rank") - F.col("from_piece")
    # The plan has a few ranges per length at most, whatever the number of documents.
    placed = ranked.join(F.broadcast(plan), "length").where((at >= 0) & (at < F.col("pieces")))
    return placed.select(
        "row_no",
        "id",
        F.col("piece").cast("int").alias("piece"),
        "start",
        "length",
        "ids_crc32",
        (F.col("from_sequence") + F.floor(at / F.col("side"))).alias("sequence_id"),
        (F.col("from_offset") + at % F.col("side") * F.col("length")).alias("offset"),
    )
