"""Scoring texts with an n-gram language model learned from the corpus itself.

The model is a weighted backoff automaton. A state is a history of up to two words that the
training texts contain; an arc of a state is a word seen after that history, weighted with its
smoothed log-probability; where a state has no arc for the next word, its failure arc leads to the
history without its oldest word, at the cost of the mass kept for unseen words. A text is scored in
one traversal from left to right that carries the state and adds up the weights.

Counts of a large corpus fit no single machine, so nothing holds the whole automaton. The table is
cut into blocks of adjacent rows. Each block sends its distinct n-grams, dealt out by hash, to be
added up over all blocks, and gets back the totals in the same order. That is all a block needs to
build its own part of the automaton: every arc its texts can ask for.

Smoothing is hierarchical: a history of count c gives c / (c + m) of the mass to what followed it
and m / (c + m) to the shorter history; the last one is add-half smoothing over the vocabulary.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerscope.llm.stored import numbered, shuffle_parts, stored
from ledgerscope.llm.words import chain, hash_words

#: Words of history that count as much as the shorter history they back off to.
WEIGHT_OF_PAIRS, WEIGHT_OF_TRIPLES = 6.0, 2.0

_BLOCK_BITS = 11  # 2048 adjacent rows
_START, _END = np.uint64(0x51A7), np.uint64(0xE0D)
_GRAMS_END = 3 << 62  # one quarter of the hashes for each length of n-gram, the last one is free


def _tokens(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts, each text followed by an end, and where each text begins."""
    words, bounds = hash_words(texts)
    n = len(bounds) - 1
    tokens = np.full(len(words) + n, _END, np.uint64)
    place = np.arange(len(words)) + np.repeat(np.arange(n), np.diff(bounds))
    tokens[place] = words
    return tokens, bounds + np.arange(n + 1)


def _grams(tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Hashes of the 1-, 2- and 3-grams that end at each token; the top two bits tell which."""
    starts = bounds[:-1]
    before = np.roll(tokens, 1)
    before[starts] = _START
    second = np.roll(before, 1)
    second[starts] = _START
    pairs = chain(before, tokens)
    kinds = [tokens, pairs, chain(second, pairs)]
    return np.stack([(g >> np.uint64(2)) | np.uint64(k << 62) for k, g in enumerate(kinds)])


def _pack(values: np.ndarray) -> bytes:
    steps = np.diff(values, prepend=np.uint64(0))
    return np.ascontiguousarray(steps.view(np.uint8).reshape(-1, 8).T).tobytes()


def _unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(np.uint64).ravel(), dtype=np.uint64)


def _small(counts: np.ndarray) -> bytes:
    """Counts as compressed bytes: nearly all are 0 or 1."""
    return zlib.compress(counts.astype("<u8" if counts.max(initial=0) >= 2**32 else "<u4").tobytes(), 1)


def _counts(data: bytes, n: int) -> np.ndarray:
    raw = zlib.decompress(data)
    return np.frombuffer(raw, "<u8" if len(raw) == 8 * n and n else "<u4")


def _block_grams(buckets: int):
    """Each block's distinct n-grams and how often its training texts have them, by bucket."""
    edges = [_GRAMS_END * k // buckets for k in range(1, buckets)]
    edges = np.array(edges, np.uint64)
    names = ["block", "bucket", "grams", "counts"]

    def emit(block: int, rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(rows)
        tokens, bounds = _tokens(table["text"])
        train = np.repeat(~table["held_out"].to_numpy(), np.diff(bounds))
        grams, place = np.unique(_grams(tokens, bounds).ravel(), return_inverse=True)
        counts = np.bincount(place, np.tile(train, 3), len(grams)).astype(np.int64)
        cuts = [0, *np.searchsorted(grams, edges).tolist(), len(grams)]
        out = [(block, k, _pack(grams[a:b]), _small(counts[a:b])) for k, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
        kinds = [pa.int64(), pa.int32(), pa.binary(), pa.binary()]
        return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        current = None
        for batch in batches:
            blocks = batch["block"].to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(blocks)) + 1).tolist(), len(blocks)]
            for a, b in zip(cuts, cuts[1:]):
                if a == b:
                    continue
                if held and blocks[a] != current:
                    yield emit(current, held)
                    held = []
                current = int(blocks[a])
                held.append(batch.slice(a, b - a))
        if held:
            yield emit(current, held)

    return run


def _totals(table: pa.Table) -> pa.Table:
    """Counts over all blocks of one bucket's n-grams, in the order in which each block sent them."""
    grams = [_unpack(g) for g in table["grams"].to_pylist()]
    sizes = [len(g) for g in grams]
    counts = np.concatenate([_counts(c, n) for c, n in zip(table["counts"].to_pylist(), sizes)])
    distinct, place = np.unique(np.concatenate(grams), return_inverse=True)
    total = np.bincount(place, counts, len(distinct)).astype(np.int64)
    words = total[: np.searchsorted(distinct, np.uint64(1 << 62))]
    cuts = np.cumsum([0, *sizes])
    rest = len(sizes) - 1
    return pa.table(
        {
            "block": table["block"],
            "bucket": table["bucket"],
            "totals": pa.array([_small(total[place[a:b]]) for a, b in zip(cuts, cuts[1:])], pa.binary()),
            "size": pa.array(sizes, pa.int64()),
            "tokens": pa.array([int(words.sum())] + [0] * rest, pa.int64()),
            "types": pa.array([int((words > 0).sum())] + [0] * rest, pa.int64()),
        }
    )


def traverse(arcs: np.ndarray, failures: np.ndarray, known: np.ndarray) -> float:
    """Log-probability of one text: a walk through the automaton that carries its state.

    The state is the number of words of history that it stands for. Per token, ``arcs`` has the
    weight of the arc from the states of 0, 1 and 2 words (0.0 where there is none), ``failures``
    that of the failure arcs from 1 and 2 words, ``known`` the longest history after the token.
    """
    state, score = 2, 0.0
    for none, one, two, fail_one, fail_two, after in zip(*arcs.tolist(), *failures.tolist(), known.tolist()):
        if state == 2:
            if two:
                score += two
                state = after
                continue
            score += fail_two
        if state:
            if one:
                score += one
                state = after
                continue
            score += fail_one
        score += none
        state = after
    return score


def _scores(train_tokens: int, train_types: int, train_texts: int):
    def run(texts: pa.Table, answers: pa.Table) -> pa.Table:
        tokens, bounds = _tokens(texts["text"])
        grams, place = np.unique(_grams(tokens, bounds).ravel(), return_inverse=True)
        answers = answers.sort_by("bucket")
        totals = np.concatenate([_counts(t, n) for t, n in zip(answers["totals"].to_pylist(), answers["size"].to_pylist())])
        word, pair, triple = totals[place].reshape(3, -1).astype(np.float64)

        # The history of a token is the n-gram that ended one token earlier.
        one, two = np.roll(word, 1), np.roll(pair, 1)
        one[bounds[:-1]] = two[bounds[:-1]] = train_texts
        base = (word + 0.5) / (train_tokens + 0.5 * (train_types + 1))
        after_one = (pair + WEIGHT_OF_PAIRS * base) / (one + WEIGHT_OF_PAIRS)
        after_two = (triple + WEIGHT_OF_TRIPLES * after_one) / (two + WEIGHT_OF_TRIPLES)
        low = np.log10(base)
        arcs = np.stack([low, np.where(pair > 0, np.log10(after_one), 0.0), np.where(triple > 0, np.log10(after_two), 0.0)])
        failures = np.log10(np.stack([WEIGHT_OF_PAIRS / (one + WEIGHT_OF_PAIRS), WEIGHT_OF_TRIPLES / (two + WEIGHT_OF_TRIPLES)]))
        known = np.where(pair > 0, 2, np.where(word > 0, 1, 0))

        cuts = list(zip(bounds.tolist(), bounds[1:].tolist()))
        return pa.table(
            {
                "row_no": texts["row_no"],
                "id": texts["id"],
                "held_out": texts["held_out"],
                "n_tokens": pa.array(np.diff(bounds), pa.int64()),
                "n_known": pa.array(np.add.reduceat((word > 0).astype(np.int64), bounds[:-1]), pa.int64()),
                "base_score": pa.array(np.add.reduceat(low, bounds[:-1])),
                "score": pa.array([traverse(arcs[:, a:b], failures[:, a:b], known[a:b]) for a, b in cuts], pa.float64()),
            }
        )

    return run


def score_texts(
    docs: DataFrame, held_out: Column, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The log10 probability of every text of ``docs`` (a stored table) under a 3-gram model.

    The model learns from the rows for which ``held_out`` is false or null. Returns ``row_no``,
    ``id``, ``held_out``, ``n_tokens`` (words and one end), ``n_known`` (tokens that training texts
    have), ``train_tokens``, ``base_score`` (each token on its own) and ``score``.

    A null, empty or blank text is an end alone. Repeated rows are learned and scored each time.
    Without training rows every token is equally unknown; an empty table gives an empty result.
    """
    parts = shuffle_parts(docs)
    rows = numbered(
        docs.select(
            F.col(id_column).cast("long").alias("id"),
            F.coalesce(held_out, F.lit(False)).alias("held_out"),
            F.col(text_column).alias("text"),
        )
    ).withColumn("block", F.shiftright("row_no", _BLOCK_BITS))
    n_bytes = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(parts, n_bytes // 8_000_000)

    grams = rows.select("block", "held_out", "text").mapInArrow(
        _block_grams(buckets), "block long, bucket int, grams binary, counts binary"
    )
    totals = stored(
        grams.repartition(buckets, "bucket")
        .groupBy("bucket")
        .applyInArrow(_totals, "block long, bucket int, totals binary, size long, tokens long, types long")
    )
    n, v = totals.agg(F.sum("tokens"), F.sum("types")).first()
    texts = rows.where("NOT held_out").count()
    scored = (
        rows.groupBy("block")
        .cogroup(totals.select("block", "bucket", "totals", "size").groupBy("block"))
        .applyInArrow(
            _scores(n or 0, v or 0, texts),
            "row_no long, id long, held_out boolean, n_tokens long, n_known long, base_score double, score double",
        )
    )
    return scored.withColumn("train_tokens", F.lit(n or 0).cast("long"))
