"""Iterative graph algorithms over the transfer graph, as joins and aggregations.

Each iteration is a few shuffle joins and partial aggregations; its result is checkpointed to
the session's checkpoint folder (``spark.checkpoint.dir``), which cuts the lineage so plans stay
small and a lost executor recomputes at most one iteration. Nothing is collected to the driver
except scalar convergence measures.

Skew: a hub vertex can own a large share of all edges. Edge lists are deduplicated with partial
aggregation first; joins keyed on a hub are left to adaptive execution, which splits skewed
partitions; joins keyed on a label that almost every vertex shares (the component minimum) go
through the set of distinct labels first, which collapses the hot key map-side.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscope.operators.joins import maybe_broadcast
from ledgerscope.session import checkpoint_dir


def _checkpoint(df: DataFrame) -> DataFrame:
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def with_short_plans(search: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Plan the rounds of ``search`` without what Spark infers about joined columns.

    Spark keeps that knowledge even through checkpoints. In a loop it grows until planning takes longer
    than the work. The session's setting is restored afterwards.
    """

    @wraps(search)
    def run(links: DataFrame, *args, **options) -> DataFrame:
        conf, key = links.sparkSession.conf, "spark.sql.constraintPropagation.enabled"
        before = conf.get(key)
        conf.set(key, "false")
        try:
            return search(links, *args, **options)
        finally:
            conf.set(key, before)

    return run


def placement(spark, rows: int, rows_per_part: int = 500_000) -> int:
    """Partitions for an edge list of ``rows`` rows: about ``rows_per_part`` each."""
    return max(2, -(-rows // rows_per_part))


def numbered_vertices(vertices: DataFrame) -> DataFrame:
    """The distinct ``node`` values with an ``id`` each: numbers in the order of the nodes.

    Rounds over the links then move and store short numbers instead of names, and the smallest number
    still belongs to the smallest name.
    """
    in_order = vertices.select("node").distinct().orderBy("node")
    return _checkpoint(in_order.withColumn("id", F.monotonically_increasing_id()))


def with_numbers(rows: DataFrame, numbers: DataFrame, *columns: str) -> DataFrame:
    """``rows`` with the vertices in ``columns`` replaced by their numbers; rows with unknown ones are left out."""
    for c in columns:
        found = rows.join(numbers.select(F.col("node").alias(c), F.col("id").alias("_number")), c)
        rows = found.drop(c).withColumnRenamed("_number", c)
    return rows


def with_names(rows: DataFrame, numbers: DataFrame, *columns: str) -> DataFrame:
    """``rows`` with the numbers in ``columns`` replaced by the vertices they stand for."""
    for c in columns:
        found = rows.join(numbers.select(F.col("id").alias(c), F.col("node").alias("_name")), c)
        rows = found.drop(c).withColumnRenamed("_name", c)
    return rows


def _hubs(edges: DataFrame, column: str, hub_degree: int) -> DataFrame:
    """Vertices with more than ``hub_degree`` edges: at most edges / hub_degree, so few by design."""
    degree = edges.groupBy(column).agg(F.count(F.lit(1)).alias("degree"))
    return _checkpoint(degree.where(F.col("degree") > hub_degree).select(column))


def checkpoint_placed(df: DataFrame, parts: int, column: str) -> DataFrame:
    """Hash-partition ``df`` by ``column`` and checkpoint it, keeping that partitioning known.

    The checkpoint is computed with adaptive execution off for this one step, because an
    adaptive plan does not report its final partitioning to the checkpoint; later joins on
    ``column`` then shuffle only their other side.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    previous = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return df.repartition(parts, column).checkpoint(eager=True)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", previous)


class PlacedLinks:
    """Directed links (src, dst) stored so that values of ``src`` reach ``dst`` again and again.

    Links are placed once by source, so a round shuffles only the values. Links of hubs (more than
    ``hub_degree`` of them; by default at most one hub per partition) are spread by destination and
    meet a broadcast of the hubs' values.
    """

    def __init__(self, links: DataFrame, hub_degree: int | None = None) -> None:
        links = _checkpoint(links.select("src", "dst").distinct())
        self.count = links.count()
        parts = placement(links.sparkSession, self.count)
        hubs = _hubs(links, "src", hub_degree or max(1000, self.count // parts))
        self._hubs = hubs if not hubs.isEmpty() else None
        if self._hubs is None:
            self._local = checkpoint_placed(links, parts, "src")
        else:
            self._local = checkpoint_placed(links.join(F.broadcast(hubs), "src", "left_anti"), parts, "src")
            self._spread = _checkpoint(links.join(F.broadcast(hubs), "src", "left_semi").repartition(parts, "dst"))

    def carry(self, values: DataFrame) -> DataFrame:
        """``values`` (column ``node`` and others) as they arrive: ``dst`` and the other columns, per link."""
        values = values.withColumnRenamed("node", "src")
        out = self._local.join(values, "src").drop("src")
        if self._hubs is not None:
            out = out.unionByName(self._spread.join(F.broadcast(values.join(self._hubs, "src")), "src").drop("src"))
        return out


def shortest_hops(
    edges: DataFrame, seeds: DataFrame, max_hops: int, hub_degree: int | None = None
) -> DataFrame:
    """Breadth-first search from ``seeds`` (column ``node``) along directed ``edges`` (src, dst).

    Returns ``(node, hop)`` for every node first reached after 1..``max_hops`` steps; seeds
    themselves are not returned.

    Distinct links are placed once by source, so a hop shuffles only the frontier (or
    broadcasts it when it is under the row bound). Links of hub sources (out-degree above
    ``hub_degree``, by default links / shuffle partitions, so at most that many hubs) are
    spread by destination and meet a broadcast of the hubs present in the frontier.
    """
    spark = seeds.sparkSession
    links = _checkpoint(edges.select("src", "dst").distinct())
    total = links.count()
    parts = placement(spark, total)
    if hub_degree is None:
        hub_degree = max(1000, total // parts)
    hubs = _hubs(links, "src", hub_degree)
    local_links = checkpoint_placed(links.join(F.broadcast(hubs), "src", "left_anti"), parts, "src")
    hub_links = _checkpoint(links.join(F.broadcast(hubs), "src", "left_semi").repartition(parts, "dst"))
    hubs = hubs.withColumnRenamed("src", "node")
    has_hubs = hubs.limit(1).count() > 0
    visited = _checkpoint(seeds.select("node").distinct().withColumn("hop", F.lit(0)))
    frontier = visited.select("node")
    found = []
    for hop in range(1, max_hops + 1):
        from_local = maybe_broadcast(frontier).join(local_links, F.col("node") == F.col("src"))
        reached = from_local.select(F.col("dst").alias("node"))
        if has_hubs:
            hub_frontier = F.broadcast(frontier.join(hubs, "node"))
            from_hubs = hub_frontier.join(hub_links, F.col("node") == F.col("src"))
            reached = reached.unionByName(from_hubs.select(F.col("dst").alias("node")))
        reached = reached.distinct()
        new = reached.join(visited.select("node"), "node", "left_anti").withColumn(
            "hop", F.lit(hop)
        )
        new = _checkpoint(new)
        found.append(new)
        visited = _checkpoint(visited.unionByName(new))
        frontier = new.select("node")
    out = found[0]
    for part in found[1:]:
        out = out.unionByName(part)
    return out


@with_short_plans
def connected_components(
    edges: DataFrame, vertices: DataFrame, max_rounds: int = 100, hub_degree: int | None = None
) -> DataFrame:
    """Label every vertex with the smallest vertex of its connected component.

    Min-label propagation with pointer jumping: each round a vertex takes the smallest label
    among itself and its neighbours, then jumps to its label's label. Labels only decrease and
    stay inside the component, so the fixpoint labels every vertex with its component minimum;
    pointer jumping makes the number of rounds grow with the logarithm of the diameter instead
    of the diameter. ``edges`` has columns (a, b), read as undirected; ``vertices`` a column
    ``node``. Returns ``(node, label)``.

    The symmetric edge list is placed once, hash-partitioned by the neighbour whose label it
    carries, so a round shuffles only the labels. Edges of hub vertices (degree above
    ``hub_degree``, by default edges / shuffle partitions; at most ``edges / hub_degree`` of
    them, so their labels are always a small broadcast) are spread by the other end instead.
    """
    spark = vertices.sparkSession
    numbers = numbered_vertices(vertices)
    edges = with_numbers(edges.where(F.col("a") != F.col("b")).select("a", "b"), numbers, "a", "b")
    pairs = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()
    sym = pairs.select(F.col("a").alias("src"), F.col("b").alias("dst")).unionByName(
        pairs.select(F.col("b").alias("src"), F.col("a").alias("dst"))
    )
    sym = _checkpoint(sym)
    total = sym.count()
    parts = placement(spark, total)
    if hub_degree is None:
        hub_degree = max(1000, total // parts)
    hubs = _hubs(sym, "dst", hub_degree)
    local_links = checkpoint_placed(sym.join(F.broadcast(hubs), "dst", "left_anti"), parts, "dst")
    hub_links = _checkpoint(sym.join(F.broadcast(hubs), "dst", "left_semi").repartition(parts, "src"))
    has_hubs = hubs.limit(1).count() > 0
    labels = _checkpoint(numbers.select(F.col("id").alias("node"), F.col("id").alias("label")))
    for _ in range(max_rounds):
        neighbour_labels = labels.select(F.col("node").alias("dst"), "label")
        offered = local_links.join(neighbour_labels, "dst").select("src", "label")
        if has_hubs:
            hub_labels = F.broadcast(neighbour_labels.join(hubs, "dst"))
            offered = offered.unionByName(hub_links.join(hub_labels, "dst").select("src", "label"))
        neighbour_min = offered.groupBy("src").agg(F.min("label").alias("nlabel"))
        stepped = labels.join(neighbour_min, F.col("node") == F.col("src"), "left").select(
            "node",
            F.col("label").alias("old"),
            F.least("label", F.coalesce("nlabel", "label")).alias("label"),
        )
        stepped = _checkpoint(stepped)
        # Pointer jumping through the distinct labels (the hot key collapses map-side).
        targets = stepped.select(F.col("label").alias("target")).distinct()
        hops = _checkpoint(
            targets.join(stepped.select(F.col("node").alias("target"), F.col("label").alias("jump")), "target")
        )
        jumped = stepped.join(maybe_broadcast(hops), F.col("label") == F.col("target"), "left")
        new_labels = jumped.select(
            "node", "old", F.least("label", F.coalesce("jump", "label")).alias("label")
        )
        new_labels = _checkpoint(new_labels)
        changed = new_labels.where(F.col("label") != F.col("old")).limit(1).count()
        labels = new_labels.select("node", "label")
        if changed == 0:
            return _checkpoint(with_names(labels, numbers, "label", "node").select("node", "label"))
    raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")


def chain_ends(links: DataFrame) -> DataFrame:
    """Follow every node's chain of links to its end.

    ``links`` has one row per node: ``node``, the node it points to in ``next``, and ``open``, whether
    the chain goes on from there (``next`` then has a row of its own). Chains must not form circles.
    Returns ``(node, last, steps)``. In each round a node takes over the way that its target has
    already found, so the rounds grow with the logarithm of the longest chain. A target that very many
    nodes point to has one row on its side of the join, so adaptive execution can split the others.
    """
    ways = _checkpoint(links.select("node", F.col("next").alias("last"), F.lit(1).alias("steps"), "open"))
    while not ways.where("open").isEmpty():
        going = ways.where("open")
        targets = going.select(F.col("last").alias("node")).distinct()
        onward = ways.join(targets, "node", "left_semi").select(
            F.col("node").alias("last"), F.col("last").alias("end"), F.col("steps").alias("more"), F.col("open").alias("further")
        )
        moved = going.join(maybe_broadcast(_checkpoint(onward)), "last").select(
            "node", F.col("end").alias("last"), (F.col("steps") + F.col("more")).alias("steps"), F.col("further").alias("open")
        )
        ways = _checkpoint(ways.where("NOT open").unionByName(moved))
    return ways.drop("open")


def pagerank(
    weighted_edges: DataFrame,
    vertices: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-6,
    max_iterations: int = 300,
    hub_degree: int | None = None,
) -> DataFrame:
    """Weighted PageRank by power iteration, with dangling mass spread uniformly.

    ``weighted_edges`` has (src, dst, w); ``vertices`` a column ``node``. Solves
    r(v) = (1 - d)/N + d * (sum_u r(u) w(u,v) / W(u) + S/N), where S is the rank held by vertices
    without out-links, and stops when no rank changes by more than ``tolerance`` relative to
    its value. Returns ``(node, rank)``; ranks sum to 1.

    The edge list is placed once: edges of ordinary sources are hash-partitioned by source and
    checkpointed, so each iteration shuffles only the per-vertex ranks to meet them. Hub sources
    (out-degree above ``hub_degree``, by default edges / placement partitions) would put a large
    share of the edges in one task; their edges are spread by destination instead and meet a
    broadcast of the hubs' ranks. There are at most ``edges / hub_degree`` hubs, a bound that
    holds by construction, so that broadcast is always small.
    """
    spark = vertices.sparkSession
    n = vertices.select("node").distinct().count()
    edges = _checkpoint(weighted_edges.select("src", "dst", "w"))
    out_weight = edges.groupBy("src").agg(F.sum("w").alias("out_w"))
    total = edges.count()
    parts = placement(spark, total)
    if hub_degree is None:
        hub_degree = max(1000, total // parts)
    hubs = _hubs(edges, "src", hub_degree)
    local_links = checkpoint_placed(edges.join(F.broadcast(hubs), "src", "left_anti"), parts, "src")
    hub_links = _checkpoint(edges.join(F.broadcast(hubs), "src", "left_semi").repartition(parts, "dst"))
    has_hubs = hubs.limit(1).count() > 0
    # Ranks are divided by the out-weight on the vertex side, so edges never meet that table.
    senders = out_weight.select(F.col("src").alias("node"), "out_w")
    ranks = _checkpoint(
        vertices.select("node")
        .distinct()
        .join(senders, "node", "left")
        .select("node", "out_w", F.lit(1.0 / n).alias("rank"))
    )
    base = (1.0 - damping) / n
    for _ in range(max_iterations):
        dangling_mass = ranks.where(F.col("out_w").isNull()).agg(F.coalesce(F.sum("rank"), F.lit(0.0)))
        s = dangling_mass.scalar()
        share = (F.col("rank") / F.col("out_w")).alias("share")
        source_ranks = ranks.where(F.col("out_w").isNotNull()).select(F.col("node").alias("src"), share)
        local = local_links.join(source_ranks, "src")
        contributions = local.select("dst", (F.col("share") * F.col("w")).alias("c"))
        if has_hubs:
            hub_ranks = F.broadcast(source_ranks.join(hubs, "src"))
            spread = hub_links.join(hub_ranks, "src")
            contributions = contributions.unionByName(
                spread.select("dst", (F.col("share") * F.col("w")).alias("c"))
            )
        incoming = contributions.groupBy("dst").agg(F.sum("c").alias("c"))
        new = ranks.join(incoming, F.col("node") == F.col("dst"), "left").select(
            "node",
            "out_w",
            (F.lit(base) + F.lit(damping) * (F.coalesce("c", F.lit(0.0)) + s / F.lit(n))).alias("rank"),
            F.col("rank").alias("old"),
        )
        new = _checkpoint(new)
        delta = new.agg(F.max(F.abs(F.col("rank") - F.col("old")) / F.col("old"))).first()[0]
        ranks = new.select("node", "out_w", "rank")
        if delta is None or delta < tolerance:
            return ranks.select("node", "rank")
    raise RuntimeError(f"ranks did not converge in {max_iterations} iterations")
