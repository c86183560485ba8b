"""Densely linked parts of a graph: core numbers and groups that reach each other.

Both run in rounds over links that are placed once (:class:`~ledgerscope.operators.graph.PlacedLinks`).
Every round is written to the checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerscope.operators.graph import PlacedLinks, numbered_vertices, with_names, with_numbers, with_short_plans
from ledgerscope.session import checkpoint_dir


@with_short_plans
def core_numbers(edges: DataFrame, vertices: DataFrame, hub_degree: int | None = None) -> DataFrame:
    """``node``, ``neighbours`` and ``core`` of every vertex of an undirected graph (a, b).

    The core number is the largest k for which a vertex belongs to a group whose members each have k
    neighbours within it. It starts as the number of neighbours. In each round a vertex lowers it to
    the largest k such that k neighbours have at least k themselves, until nothing changes. Only the
    number of neighbours with each value is counted, so a hub's neighbours are never gathered.
    """
    checkpoint_dir(vertices.sparkSession)
    numbers = numbered_vertices(vertices)
    apart = with_numbers(edges.where("a <> b").select("a", "b"), numbers, "a", "b")
    both_ways = apart.selectExpr("a AS src", "b AS dst").unionByName(apart.selectExpr("b AS src", "a AS dst"))
    links = PlacedLinks(both_ways, hub_degree)
    nodes = numbers.select(F.col("id").alias("node"))
    degrees = links.carry(nodes).groupBy("dst").agg(F.count(F.lit(1)).alias("n"))
    joined = nodes.join(degrees, F.col("node") == F.col("dst"), "left")
    cores = joined.select("node", F.coalesce("n", F.lit(0)).alias("neighbours")).withColumn("core", F.col("neighbours")).checkpoint()
    downwards = Window.partitionBy("dst").orderBy(F.col("core").desc())
    while True:
        counts = links.carry(cores.select("node", "core")).groupBy("dst", "core").agg(F.count(F.lit(1)).alias("n"))
        as_high = counts.withColumn("n", F.sum("n").over(downwards))
        offered = as_high.groupBy(F.col("dst").alias("node")).agg(F.max(F.least("core", "n")).alias("core"))
        new = _lowest(cores, offered, "core").checkpoint()
        cores = new.drop("old")
        if new.where("core < old").isEmpty():
            return with_names(cores, numbers, "node").select("node", "neighbours", "core").checkpoint()


def _lowest(known: DataFrame, offered: DataFrame, column: str) -> DataFrame:
    """``known`` with the lowest value of ``column`` per node among known and offered ones, and the known one as ``old``.

    An aggregation instead of a join: Spark keeps what it can infer about joined columns even through
    checkpoints, and in a loop that knowledge grows until planning takes longer than the work.
    """
    both = known.withColumn("old", F.col(column)).unionByName(offered, allowMissingColumns=True)
    others = [F.max(c).alias(c) for c in known.columns if c not in ("node", column)]
    return both.groupBy("node").agg(F.min(column).alias(column), F.max("old").alias("old"), *others)


def _smallest_source(links: PlacedLinks, nodes: DataFrame) -> DataFrame:
    """The smallest node from which each node can be reached, itself included, as ``label``."""
    labels = nodes.select("node", F.col("node").alias("label")).checkpoint()
    while True:
        offered = links.carry(labels).withColumnRenamed("dst", "node")
        stepped = _lowest(labels, offered, "label").drop("old").persist()
        # What reaches a node's label reaches the node too, which shortens long chains.
        heads = stepped.select(F.col("label").alias("head")).distinct()
        further = heads.join(stepped.select(F.col("node").alias("head"), F.col("label").alias("further")), "head")
        further = stepped.join(further, F.col("label") == F.col("head")).select("node", F.col("further").alias("label"))
        new = _lowest(labels, stepped.unionByName(further), "label").checkpoint()
        stepped.unpersist()
        labels = new.select("node", "label")
        if new.where("label < old").isEmpty():
            return labels


def _without_ends(links: DataFrame) -> DataFrame:
    """Links without those that cannot lie on a circle because one end leads nowhere or is never reached."""
    left = links.count()
    while left:
        starts, ends = links.select(F.col("src").alias("dst")).distinct(), links.select(F.col("dst").alias("src")).distinct()
        links = links.join(starts, "dst", "left_semi").join(ends, "src", "left_semi").select("src", "dst").checkpoint()
        before, left = left, links.count()
        if left > 0.9 * before:  # the search below copes with the rest
            break
    return links


def circular_groups(links: DataFrame, hub_degree: int | None = None) -> DataFrame:
    """``node``, ``ring`` for every node that can be reached from itself through another one.

    A ring is a largest group of nodes that all reach each other (a strongly connected component),
    named by its smallest node. Each round labels every node with the smallest node that reaches it
    and, within a label, with the smallest node that it reaches. Where both agree, the node lies in
    that node's ring, which is then taken out. Links between different labels cannot lie in a ring.
    """
    checkpoint_dir(links.sparkSession)
    links = links.where("src <> dst").select("src", "dst").distinct().checkpoint()
    rings = links.selectExpr("src AS node", "src AS ring").limit(0)
    while True:
        links = _without_ends(links)
        if links.isEmpty():
            return rings
        nodes = links.select(F.col("src").alias("node")).unionByName(links.select(F.col("dst").alias("node"))).distinct()
        reached = _smallest_source(PlacedLinks(links, hub_degree), nodes)
        start, end = (reached.select(F.col("node").alias(c), F.col("label").alias(f"{c}_label")) for c in ("src", "dst"))
        inside = links.join(start, "src").join(end, "dst").where("src_label = dst_label").select("src", "dst").checkpoint()
        backwards = PlacedLinks(inside.selectExpr("dst AS src", "src AS dst"), hub_degree)
        reaching = _smallest_source(backwards, nodes).withColumnRenamed("label", "back")
        found = reached.join(reaching, "node").where("label = back").select("node", F.col("label").alias("ring")).checkpoint()
        rings = rings.unionByName(found.join(found.where("node <> ring").select("ring").distinct(), "ring", "left_semi").select("node", "ring"))
        for end_name in ("src", "dst"):
            inside = inside.join(found.select(F.col("node").alias(end_name)), end_name, "left_anti")
        links = inside.select("src", "dst").checkpoint()
