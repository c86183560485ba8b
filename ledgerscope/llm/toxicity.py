"""Toxicity scores from the nearest labelled examples, by exact TF-IDF cosine.

A bounded sample of labelled texts is the memory of the scorer. Examples and texts are TF-IDF vectors
over all their words; a word that toxic examples have more often than clean ones, beyond chance,
weighs more by the logarithm of how much more often. An index with the largest weights per block of
examples leaves out the blocks that can't hold one of the nearest, so a search is exact. The neighbours vote by cosine; how often a given
vote was right among the examples themselves, each left out in turn, makes it a probability.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerscope.llm.stored import numbered, stored
from ledgerscope.llm.words import NOT_LETTERS, hash_words, text_slices

_BLOCK = 256

#: More than single precision can be off in a cosine.
_ROUNDING = 2e-5

#: Texts that are scored together.
_TOGETHER = 128

#: Words of examples that are put into the index at a time.
_ENTRIES_AT_ONCE = 1 << 18


def _ranges(begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The numbers from each begin up to its end, one range after another."""
    sizes = ends - begins
    return np.repeat(begins - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


class BlockMaxIndex:
    """Exact k nearest sparse vectors by cosine, for many queries of length one at once.

    The rows lie in blocks. Rare terms have inverted lists, which are short. The ``common`` most
    frequent terms have their weights in a dense matrix, and the largest weight in each block. For a
    query, the lists give every row's share of the cosine that comes from rare terms. The largest
    such share in a block and the block's largest common weights bound what its rows can reach, so
    common terms are only worked out for blocks that may hold one of the k nearest.

    With ``levels``, ``weights`` are places in them, which takes a fraction of the memory. With
    ``factors``, a weight is multiplied by that of its term.
    """

    def __init__(
        self,
        rows: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        n_terms: int,
        common: int = 512,
        levels: np.ndarray | None = None,
        factors: np.ndarray | None = None,
    ) -> None:
        if len(rows) and (rows[1:] < rows[:-1]).any():
            order = np.argsort(rows, kind="stable")
            rows, terms, weights = rows[order], terms[order], weights[order]
        self.terms, self.weights, self.levels = terms.astype(np.int32, copy=False), weights, levels
        self.factors = np.ones(n_terms) if factors is None else factors
        self.n_rows = int(rows[-1]) + 1 if len(rows) else 0
        self.starts = np.searchsorted(rows, np.arange(self.n_rows + 1, dtype=rows.dtype))
        # Every worker builds the index, so it is filled in parts: all at once would take twice its room.
        parts = [slice(at, at + _ENTRIES_AT_ONCE) for at in range(0, len(rows), _ENTRIES_AT_ONCE)]
        frequency = np.zeros(n_terms, np.int64)
        for part in parts:
            frequency += np.bincount(self.terms[part], minlength=n_terms)
        frequent = np.argsort(-frequency, kind="stable")[:common]
        self.column = np.full(n_terms, -1, np.int32)
        self.column[frequent] = np.arange(len(frequent))
        self.dense = np.zeros((self.n_rows, len(frequent)), np.float32)
        frequency[frequent] = 0
        self.lists = np.r_[0, np.cumsum(frequency)]
        self.list_rows = np.empty(self.lists[-1], np.min_scalar_type(self.n_rows))
        self.list_weights = np.empty(self.lists[-1], np.float32)
        squares = np.zeros(self.n_rows)
        for part in parts:
            squares += np.bincount(rows[part], (self._bare(part) * self.factors[self.terms[part]]) ** 2, self.n_rows)
        self.lengths = np.where(squares > 0, np.sqrt(squares), 1)
        free = self.lists[:-1].copy()
        for part in parts:
            own_rows, own_terms = rows[part], self.terms[part]
            own_weights = self._bare(part) * self.factors[own_terms] / self.lengths[own_rows]
            column = self.column[own_terms]
            is_common = column >= 0
            self.dense[own_rows[is_common], column[is_common]] = own_weights[is_common]
            rare = np.flatnonzero(~is_common)
            rare = rare[np.argsort(own_terms[rare], kind="stable")]
            filled = free + np.bincount(own_terms[rare], minlength=n_terms)
            places = _ranges(free, filled)
            self.list_rows[places], self.list_weights[places] = own_rows[rare], own_weights[rare]
            free = filled
        self.blocks = np.arange(0, self.n_rows, _BLOCK)
        self.most = np.maximum.reduceat(self.dense, self.blocks, 0) if self.n_rows else self.dense
        self.query = np.zeros(n_terms)

    def _bare(self, part: slice) -> np.ndarray:
        """Weights without their terms' factors."""
        return self.weights[part] if self.levels is None else self.levels.take(self.weights[part])

    def row(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        """Terms of one row and their weights, brought to length one."""
        if i >= self.n_rows:
            return self.terms[:0], np.zeros(0)
        here = slice(*self.starts[i : i + 2])
        terms = self.terms[here]
        return terms, self._bare(here) * self.factors[terms] / self.lengths[i]

    def nearest(self, terms: np.ndarray, weights: np.ndarray, k: int, skip: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """Rows and cosines of the ``k`` nearest, ties by row number; ``skip`` is left out."""
        return self.nearest_of_each([(terms, weights)], k, [skip])[0]

    def nearest_of_each(
        self, queries: list[tuple[np.ndarray, np.ndarray]], k: int, skip: list[int]
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """:meth:`nearest` for every query."""
        if not self.n_rows:
            return [(np.zeros(0, int), np.zeros(0))] * len(queries)
        scores = np.zeros((len(queries), self.n_rows), np.float32)
        common = np.zeros((len(queries), self.dense.shape[1]), np.float32)
        for i, (terms, weights) in enumerate(queries):
            column = self.column[terms]
            common[i, column[column >= 0]] = weights[column >= 0]
            rare, own = terms[column < 0], weights[column < 0]
            begins, ends = self.lists[rare], self.lists[rare + 1]
            posts = _ranges(begins, ends)
            products = self.list_weights[posts] * np.repeat(own, ends - begins)
            scores[i] = np.bincount(self.list_rows[posts], products, self.n_rows)
        bounds = np.maximum.reduceat(scores, self.blocks, 1) + common @ self.most.T
        waiting = np.ones(bounds.shape, bool)

        def work_out(wanted: np.ndarray) -> None:
            """Add the common terms' share for the blocks that enough queries want, or for those queries."""
            for block in np.flatnonzero(wanted.any(0)).tolist():
                rows, who = slice(self.blocks[block], self.blocks[block] + _BLOCK), wanted[:, block]
                who = slice(None) if 4 * who.sum() > len(who) and waiting[:, block].all() else np.flatnonzero(who)
                scores[who, rows] += common[who] @ self.dense[rows].T
                waiting[who, block] = False

        promising = np.zeros(bounds.shape, bool)
        np.put_along_axis(promising, np.argpartition(-bounds, min(2, bounds.shape[1] - 1), 1)[:, :2], True, 1)
        work_out(promising)
        out = []
        least = np.empty(len(queries), np.float32)
        for i, left_out in enumerate(skip):
            if left_out >= 0:
                scores[i, left_out] = -1
            near = [scores[i, start : start + _BLOCK] for start in self.blocks[~waiting[i]].tolist()]
            known = np.concatenate(near)
            least[i] = np.partition(known, -k)[-k] if len(known) > k else 0
        work_out((bounds >= least[:, None] - _ROUNDING) & waiting)
        for i, (terms, weights) in enumerate(queries):
            if skip[i] >= 0:
                scores[i, skip[i]] = -1
            found = np.flatnonzero(scores[i] >= max(least[i] - _ROUNDING, 0))
            if len(found) > k:
                rough = scores[i][found]
                found = found[rough >= np.partition(rough, -k)[-k] - _ROUNDING]
            out.append(self._exact(found, terms, weights, k))
        return out

    def _exact(self, found: np.ndarray, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The k nearest of a few rows, in double precision."""
        self.query[terms] = weights * self.factors[terms]
        ends = zip(self.starts[found].tolist(), self.starts[found + 1].tolist())
        cosines = np.array([self._bare(slice(a, b)) @ self.query.take(self.terms[a:b]) for a, b in ends]) / self.lengths[found]
        self.query[terms] = 0
        best = np.lexsort((found, -np.round(cosines, 12)))[:k]
        best = best[cosines[best] > 0]
        return found[best], cosines[best]


def rising_steps(votes: np.ndarray, truth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Isotonic fit of ``truth`` (0 or 1) by ``votes``: the votes where a step begins, and its level."""
    order = np.argsort(votes, kind="stable")
    pools: list[list[float]] = []  # first vote, sum, count
    for vote, y in zip(votes[order].tolist(), truth[order].tolist()):
        if pools and pools[-1][0] == vote:
            pools[-1][1] += y
            pools[-1][2] += 1
        else:
            pools.append([vote, y, 1])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2] and pools[-1][0] != vote:
            last = pools.pop()
            pools[-1][1] += last[1]
            pools[-1][2] += last[2]
    merged: list[list[float]] = []
    for pool in pools:
        merged.append(pool)
        while len(merged) > 1 and merged[-2][1] * merged[-1][2] >= merged[-1][1] * merged[-2][2]:
            last = merged.pop()
            merged[-1][1] += last[1]
            merged[-1][2] += last[2]
    return np.array([p[0] for p in merged]), np.array([(p[1] + 0.02) / (p[2] + 0.04) for p in merged])


class Memory:
    """Labelled examples as vectors over all their words, ready to score other texts.

    ``words`` and ``counts`` hold the distinct words of all examples and how often each occurs, end
    to end, and ``bounds`` where each example's begin. Only this compact form is sent to the workers,
    which build the index from it.
    """

    def __init__(
        self, ids: np.ndarray, toxic: np.ndarray, words: np.ndarray, counts: np.ndarray, bounds: np.ndarray, k: int
    ) -> None:
        self.ids, self.toxic, self.k = ids, toxic.astype(float), k
        n, bad = len(ids), self.toxic.sum()
        good = n - bad
        if not bad or not good:
            words, counts, bounds = words[:0], counts[:0], np.zeros(n + 1, np.int64)
        self.terms = np.unique(words)
        self.places, self.bounds = np.searchsorted(self.terms, words).astype(np.int32), bounds
        distinct = np.unique(counts)
        self.counts = np.searchsorted(distinct, counts).astype(np.min_scalar_type(len(distinct)))
        self.levels = np.log(distinct) + 1
        df = np.bincount(self.places, minlength=len(self.terms))
        b = np.bincount(self.places, np.repeat(self.toxic, np.diff(bounds)), len(self.terms))
        share = df / max(1, n)
        spread = np.sqrt(share * (1 - share) * (1 / max(1, bad) + 1 / max(1, good)))
        clear = (b / max(1, bad) - (df - b) / max(1, good)) / np.maximum(spread, 1e-9)
        odds = np.log((b + 0.5) / (bad + 1) * (good + 1) / (df - b + 0.5))
        self.weight_of_new = np.log(1 + n) + 1
        self.weight_of = (np.log((1 + n) / (1 + df)) + 1) * np.where((clear > 3) & (b >= 5), 1 + odds, 1)
        bare = np.diff(bounds) == 0
        self.without_terms = (self.toxic[bare].sum() + bad / max(1, n)) / (bare.sum() + 1)
        self.steps = np.zeros(1), np.zeros(1)

    @cached_property
    def index(self) -> BlockMaxIndex:
        numbers = np.arange(len(self.ids), dtype=np.min_scalar_type(len(self.ids)))
        rows = np.repeat(numbers, np.diff(self.bounds))
        return BlockMaxIndex(rows, self.places, self.counts, len(self.terms), levels=self.levels, factors=self.weight_of)

    def _vote(self, rows: np.ndarray, cosines: np.ndarray) -> float:
        total = cosines.sum()
        return float((cosines * self.toxic[rows]).sum() / total) if total > 0 else 0.0

    def votes_without(self, examples: list[int]) -> list[float | None]:
        """For each example the vote of all others; none when it has no words."""
        queries = [self.index.row(i) for i in examples]
        found = self.index.nearest_of_each(queries, self.k, examples if self.index.n_rows else [-1] * len(examples))
        return [self._vote(*near) if len(terms) else None for (terms, _), near in zip(queries, found)]

    def calibrate(self, votes: dict[int, float]) -> None:
        """Learn from the votes on the examples how probable a vote makes it that a text is toxic."""
        if votes:
            self.steps = rising_steps(np.array(list(votes.values())), self.toxic[list(votes)])

    def _vector(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The known words of a text and their weights, normalised over all its words."""
        words, n = np.unique(words, return_counts=True)
        place = np.minimum(np.searchsorted(self.terms, words), max(0, len(self.terms) - 1))
        known = self.terms[place] == words if len(self.terms) else np.zeros(len(words), bool)
        if not known.any():
            return place[:0], np.zeros(0)
        weights = (1 + np.log(n)) * np.where(known, self.weight_of[place], self.weight_of_new)
        return place[known], weights[known] / np.sqrt((weights**2).sum())

    def score_texts(self, texts: pa.Array) -> list[tuple[float, list[int], list[float]]]:
        """For each text the probability that it is toxic, with the nearest examples as evidence."""
        words, bounds = hash_words(texts, NOT_LETTERS)
        out = []
        for at in range(0, len(texts), _TOGETHER):
            some = bounds[at : at + _TOGETHER + 1]
            queries = [self._vector(words[a:b]) for a, b in zip(some, some[1:])]
            found = self.index.nearest_of_each(queries, self.k, [-1] * len(queries))
            for (terms, _), (rows, cosines) in zip(queries, found):
                if not len(terms):
                    out.append((self.without_terms, [], []))
                    continue
                level = self.steps[1][max(0, np.searchsorted(self.steps[0], self._vote(rows, cosines), "right") - 1)]
                out.append((float(level), self.ids[rows[:3]].tolist(), cosines[:3].tolist()))
        return out


def _words_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct words of every text with their counts, and a digest of all its words in order."""
    for batch in chain.from_iterable(map(text_slices, batches)):
        words, bounds = hash_words(batch["text"], NOT_LETTERS)
        texts = [words[a:b] for a, b in zip(bounds, bounds[1:])]
        bags = [np.unique(text, return_counts=True) for text in texts]
        ends = pa.array(np.r_[0, np.cumsum([len(w) for w, _ in bags])], pa.int32())
        distinct, counts = (np.concatenate(x) for x in zip(*bags))
        lists = [pa.ListArray.from_arrays(ends, pa.array(x, t)) for x, t in ((distinct.view(np.int64), pa.int64()), (counts, pa.int32()))]
        content = pa.array([hashlib.blake2b(text.tobytes(), digest_size=16).digest() for text in texts], pa.binary())
        yield pa.record_batch([batch["id"], batch["toxic"], *lists, content], ["id", "toxic", "words", "counts", "content"])


def learn_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    learn_from: Column,
    max_examples: int = 20_000,
    neighbours: int = 15,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> Memory:
    """The scorer's memory, from at most ``max_examples`` labelled texts.

    Of the rows of ``labels`` with a label and an id for which ``learn_from`` holds, those with the
    smallest hash of the id are taken; texts with the same words in the same order count once. The
    distinct words of the examples are held in memory. Without examples of both kinds every text gets the share of toxic ones.
    """
    usable = labels.where(F.col(label_column).isin(0, 1) & F.col(id_column).isNotNull() & learn_from)
    chosen = usable.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("toxic"))
    chosen = chosen.dropDuplicates(["id"]).orderBy(F.xxhash64("id"), "id").limit(max_examples)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kinds = "id long, toxic int, words array<long>, counts array<int>, content binary"
    texts = texts.join(F.broadcast(stored(chosen)), "id").mapInArrow(_words_of, kinds)
    first = F.min_by(F.struct("id", "words", "counts"), "id")
    examples = stored(texts.groupBy("content", "toxic").agg(first.alias("e")).select("e.*", "toxic"))

    few = examples.orderBy("id").toArrow()
    lists, counts = (few[c].combine_chunks() for c in ("words", "counts"))
    words = lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
    bounds = np.r_[0, np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))].astype(np.int64)
    ids, toxic = few["id"].to_numpy(), few["toxic"].to_numpy()
    memory = Memory(ids, toxic, words, counts.flatten().to_numpy(zero_copy_only=False), bounds, neighbours)
    del few, lists, counts, words
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(memory)

    def votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), _TOGETHER):
                some = batch["id"].slice(at, _TOGETHER)
                found = shared.value.votes_without(some.to_pylist())
                yield pa.record_batch([some, pa.array(found, pa.float64())], ["id", "vote"])

    found = spark.range(len(ids)).mapInArrow(votes, "id long, vote double").where("vote IS NOT NULL").toArrow()
    memory.calibrate(dict(sorted(zip(found["id"].to_pylist(), found["vote"].to_pylist()))))
    shared.destroy()
    return memory


def score_toxicity(
    docs: DataFrame, memory: Memory, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The toxicity of every row of ``docs``, from its whole text alone.

    Returns ``row_no``, ``id``, ``score`` (0 to 1), ``evidence`` (ids of the nearest examples) and
    ``cosines``. A null, empty or blank text, or one without any word of the examples, gets the share of toxic ones
    among such examples, without evidence. Repeated rows get equal scores.
    """
    shared = docs.sparkSession.sparkContext.broadcast(memory)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chain.from_iterable(map(text_slices, batches)):
            scored = shared.value.score_texts(batch["text"])
            score, ids, cosines = zip(*scored) if scored else ((), (), ())
            yield pa.record_batch(
                [batch["row_no"], batch["id"], pa.array(score, pa.float64()), pa.array(ids, pa.list_(pa.int64())), pa.array(cosines, pa.list_(pa.float64()))],
                ["row_no", "id", "score", "evidence", "cosines"],
            )

    rows = numbered(docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")))
    return rows.mapInArrow(run, "row_no long, id long, score double, evidence array<long>, cosines array<double>")


def without_toxic(docs: DataFrame, memory: Memory, limit: float = 0.7, text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that score under ``limit``, all columns as they were."""
    shared = docs.sparkSession.sparkContext.broadcast(memory)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chain.from_iterable(text_slices(b, text_column) for b in batches):
            scored = shared.value.score_texts(batch[text_column])
            yield batch.filter(pa.array([score < limit for score, _, _ in scored], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
