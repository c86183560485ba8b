"""The tree of common beginnings (prefix trie) of many conversations, by vertical bitmaps.

Conversations that start with the same turns can share the work and the cache of those turns. A node
of depth d is a distinct sequence of d first turns; its members are the conversations that start
with it.

Conversations are dealt out by ranges of ids and cut into shards. A shard indexes which of its
conversations have a given turn at a given place, one bit for each conversation. A depth-first walk
from the root intersects a node's members with these bitmaps to get its children. Shards never hold
texts, only a digest of each turn. What the shards found about the same node is then added up by
Spark, so a beginning that all conversations share costs one row per shard.

Sums over a node's subtree must count every node below it once, although many shards hold it. Each
node therefore belongs to the shard of its smallest member. As that shard also holds all nodes on
the way to the root, it adds its own nodes up along its own tree, and the shards' sums are added.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscope.llm.stored import stored

ROOT = bytes(16)

#: A shard ends after so many conversations, one bit each in its bitmaps, or so many turns.
SHARD_CONVERSATIONS = 2048
SHARD_TURNS = 1 << 17

_WORD = r"[^\x20\x09-\x0D]+"


def _turn_digests(turns: DataFrame, id_column: str, turn_column: str, role_column: str, text_column: str) -> DataFrame:
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_column, text_column))
    whole = F.concat(F.length(role).cast("string"), F.lit(":"), role, text)
    return turns.select(
        F.col(id_column).cast("long").alias("id"),
        F.col(turn_column).alias("turn"),
        F.unhex(F.substring(F.sha2(whole, 256), 1, 32)).alias("digest"),
        F.regexp_count(text, F.lit(_WORD)).cast("long").alias("words"),
    )


class Shard:
    """Some conversations with a bitmap for each turn and its place."""

    def __init__(self, most: int) -> None:
        self.most = most
        self.ids: list[int] = []
        self.turns: list[list[tuple[bytes, int]]] = []
        self.size = 0
        self.having: defaultdict[tuple[int, bytes], int] = defaultdict(int)
        self.longer: list[int] = []

    def is_full(self) -> bool:
        return len(self.ids) >= self.most or self.size >= SHARD_TURNS

    def add(self, conversation: int, digest: bytes | None, words: int) -> None:
        """Take in the next turn of the last conversation or of a new one; no digest means no turn."""
        if not self.ids or self.ids[-1] != conversation:
            self.ids.append(conversation)
            self.turns.append([])
        if digest is None:
            return
        own, bit = self.turns[-1], 1 << (len(self.ids) - 1)
        if len(own) == len(self.longer):
            self.longer.append(0)
        self.longer[len(own)] |= bit
        self.having[len(own), digest] |= bit
        own.append((digest, words))
        self.size += 1

    def _members(self, bits: int) -> list[int]:
        out = []
        while bits:
            lowest = bits & -bits
            out.append(self.ids[lowest.bit_length() - 1])
            bits ^= lowest
        return out

    def nodes(self) -> Iterator[tuple]:
        """All nodes from the root down, each after its parent."""
        waiting = [((1 << len(self.ids)) - 1, 0, ROOT, None, 0)]
        place = 0
        while waiting:
            members, depth, node, up, words = waiting.pop()
            going_on = members & self.longer[depth] if depth < len(self.longer) else 0
            first = self.ids[(members & -members).bit_length() - 1]
            ends = self._members(members ^ going_on)
            yield self.ids[0], place, up, node, depth, members.bit_count(), first, words, ends
            while going_on:
                next_one = (going_on & -going_on).bit_length() - 1
                digest, n_words = self.turns[next_one][depth]
                child = going_on & self.having[depth, digest]
                going_on ^= child
                name = hashlib.blake2b(node + digest, digest_size=16).digest()
                waiting.append((child, depth + 1, name, place, n_words))
            place += 1


_NODES = pa.schema(
    [("shard", pa.int64()), ("place", pa.int64()), ("up", pa.int64()), ("node", pa.binary()), ("depth", pa.int64())]
    + [("n", pa.int64()), ("first", pa.int64()), ("words", pa.int64()), ("ends", pa.list_(pa.int64()))]
)


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 10_000) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held = []
    if held:
        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


def _shard_nodes(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    def rows() -> Iterator[tuple]:
        shard = Shard(most)
        for batch in batches:
            for conversation, digest, words in zip(*(batch[c].to_pylist() for c in ("id", "digest", "words"))):
                if shard.ids and shard.ids[-1] != conversation and shard.is_full():
                    yield from shard.nodes()
                    shard = Shard(most)
                shard.add(conversation, digest, words)
        if shard.ids:
            yield from shard.nodes()

    return _batches(rows(), _NODES)


def _subtree_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums over each shard's own nodes, added up from the leaves to the root."""
    names = ("shard", "place", "up", "node", "depth", "words", "first", "conv_id", "n_convs", "n_ends")
    schema = pa.schema([("node", pa.binary())] + [(c, pa.int64()) for c in _SUMMED])

    def sums(shard: list[tuple]) -> Iterator[tuple]:
        n = len(shard)
        children, leaves, saved = [0] * n, [0] * n, [0] * n
        for _, place, up, node, depth, words, first, conv_id, n_convs, n_ends in reversed(shard):
            if first == conv_id:
                leaves[place] += n_ends == n_convs
                saved[place] += (n_convs - 1) * words
                if up is not None:
                    children[up] += 1
            if up is not None:
                leaves[up] += leaves[place]
                saved[up] += saved[place]
            parent = None if up is None else shard[up][7]
            yield node, conv_id, depth, parent, n_convs, n_ends, children[place], leaves[place], saved[place]

    def rows() -> Iterator[tuple]:
        shard: list[tuple] = []
        for batch in batches:
            for row in zip(*(batch[c].to_pylist() for c in names)):
                if shard and shard[0][0] != row[0]:
                    yield from sums(shard)
                    shard = []
                shard.append(row)
        if shard:
            yield from sums(shard)

    return _batches(rows(), schema)


_SAME = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_ends"]
_ADDED = ["n_children", "n_leaves", "saved_tokens"]
_SUMMED = _SAME + _ADDED


def shard_trees(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    id_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
    shard_size: int = SHARD_CONVERSATIONS,
) -> DataFrame:
    """The nodes of every shard's own tree, as a stored table for the functions below.

    ``turns`` has a row per turn, ordered by ``turn_column`` (nulls first, equal ones by content).
    A null role or text counts as empty. ``conversations`` may add ids that have no turns, which are
    members of the root only. Rows without an id belong to no conversation and are left out. A
    repeated row is a turn of its own. Other columns are not read.
    """
    rows = _turn_digests(turns, id_column, turn_column, role_column, text_column)
    if conversations is not None:
        ids = conversations.select(F.col(id_column).cast("long").alias("id"))
        rows = rows.unionByName(ids, allowMissingColumns=True)
    order = ["id", F.col("turn").asc_nulls_first(), "digest"]
    dealt = rows.where("id IS NOT NULL").repartitionByRange("id").sortWithinPartitions(*order)
    schema = "shard long, place long, up long, node binary, depth long, n long, first long, words long, ends array<long>"
    return stored(dealt.select("id", "digest", "words").mapInArrow(lambda rows: _shard_nodes(rows, shard_size), schema))


def tree_nodes(trees: DataFrame) -> DataFrame:
    """One row per node of the common tree of all shards.

    Columns: ``node`` (a digest of its turns), ``conv_id`` (its smallest member), ``depth``,
    ``parent_conv_id`` (null for the root), ``n_convs`` (members), ``n_ends`` (members without
    further turns), ``n_children``, ``n_leaves`` (nodes without children in its subtree) and
    ``saved_tokens``: the words that need no repeated work when each node of the subtree is worked
    through once instead of once per member. Without conversations there are no nodes.
    """
    known = trees.groupBy("node").agg(
        F.min("first").alias("conv_id"), F.sum("n").alias("n_convs"), F.sum(F.size("ends")).alias("n_ends")
    )
    rows = trees.drop("ends", "n").join(known, "node")
    rows = rows.repartition("shard").sortWithinPartitions("shard", "place")
    sums = rows.mapInArrow(_subtree_sums, "node binary, " + ", ".join(f"{c} long" for c in _SUMMED))
    return sums.groupBy("node").agg(
        *[F.max(c).alias(c) for c in _SAME], *[F.sum(c).alias(c) for c in _ADDED]
    )


def end_lists(trees: DataFrame) -> DataFrame:
    """``node``, ``ends``: ids of the conversations that end at a node, a row per node and shard.

    Lists are in ascending order, and a node's lists in the order of their first ids don't overlap.
    """
    return trees.where(F.size("ends") > 0).select("node", "ends")


def _list_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> Iterator[tuple]:
        last, digest = None, None
        for batch in batches:
            for node, text in zip(batch["node"].to_pylist(), batch["text"].to_pylist()):
                if node != last:
                    if last is not None:
                        yield last, digest.hexdigest()
                    last, digest = node, hashlib.sha256(text.encode())
                else:
                    digest.update(b"," + text.encode())
        if last is not None:
            yield last, digest.hexdigest()

    return _batches(rows(), pa.schema([("node", pa.binary()), ("ends_sha256", pa.string())]))


def nodes_with_end_digests(trees: DataFrame) -> DataFrame:
    """:func:`tree_nodes` with ``ends_sha256``, the SHA-256 of the comma-joined ids that end at a node.

    Two trees have the same conversations at a node when these agree. A digest can only be taken in
    order, so one task reads all lists of a node, but one list at a time.
    """
    text = F.array_join(F.transform("ends", lambda x: x.cast("string")), ",")
    lists = end_lists(trees).select("node", F.col("ends")[0].alias("start"), text.alias("text"))
    dealt = lists.repartition("node").sortWithinPartitions("node", "start").select("node", "text")
    digests = dealt.mapInArrow(_list_digests, "node binary, ends_sha256 string")
    nothing = F.lit(hashlib.sha256(b"").hexdigest())
    joined = tree_nodes(trees).join(digests, "node", "left")
    return joined.withColumn("ends_sha256", F.coalesce("ends_sha256", nothing))
