"""Mixing sources to target weights by budgeting down a tree.

The tree's levels are columns such as domain, language and source. A token budget starts at the
root and goes down level by level: siblings share their parent's budget by weight, and what one
cannot use (it has too few tokens, even when repeated as often as allowed) goes to its siblings
first. Only what a whole subtree cannot use reaches the siblings of its ancestors, since a node never
takes more than its leaves can.

A leaf reads its documents in epochs, each in an order drawn from a seed. Full epochs take all its
documents; the last takes the longest prefix that fits the rest of the budget.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerscope.llm.stored import numbered, shuffle_parts, stored
from ledgerscope.operators.joins import maybe_broadcast

#: Documents of a leaf that are put in order together.
_SLOT_ROWS = 1000


def share_budget(nodes: DataFrame, parent: Sequence[str]) -> DataFrame:
    """``nodes`` with ``budget``: their parent's ``given`` shared by ``weight`` up to ``capacity``.

    Siblings whose capacity is small for their weight fill up first; the others share what is
    left in proportion. A node of weight 0 gets nothing.
    """
    room = F.when(F.col("weight") > 0, F.col("capacity")).otherwise(F.lit(0.0))
    ranked = nodes.withColumn("room", room).withColumn("ratio", F.col("room") / F.nullif("weight", F.lit(0.0)))
    order = Window.partitionBy(*parent).orderBy(F.col("ratio").asc_nulls_first(), "room", "node")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.col("given") - F.coalesce(F.sum("room").over(before), F.lit(0.0))
    fair = F.col("weight") * left / F.nullif(F.sum("weight").over(onward), F.lit(0.0))
    full = ranked.withColumn("full", F.coalesce(F.col("room") <= fair, F.lit(True)))
    family = Window.partitionBy(*parent)
    taken = F.sum(F.when(F.col("full"), F.col("room")).otherwise(0.0)).over(family)
    weights = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(family)
    rest = F.greatest(F.lit(0.0), F.col("given") - taken) * F.col("weight") / F.nullif(weights, F.lit(0.0))
    return full.withColumn("budget", F.when(F.col("full"), F.col("room")).otherwise(rest)).drop("room", "ratio", "full")


def leaf_budgets(
    leaves: DataFrame, levels: Sequence[str], budget: float, weights: Mapping[tuple[str, ...], float], flatten: float, max_epochs: float
) -> DataFrame:
    """``leaves`` (the levels, ``tokens``) with the token ``budget`` of each."""
    spark = leaves.sparkSession
    stated = spark.createDataFrame(
        [("\x1f".join(path), float(w)) for path, w in weights.items()] or [("", 0.0)], "path string, stated double"
    )
    given = None
    for depth in range(1, len(levels) + 1):
        names, parent = list(levels[:depth]), list(levels[: depth - 1])
        nodes = leaves.groupBy(*names).agg(F.sum("tokens").cast("double").alias("tokens"))
        nodes = nodes.withColumn("capacity", F.col("tokens") * max_epochs).withColumn("node", F.col(names[-1]))
        nodes = nodes.withColumn("path", F.concat_ws("\x1f", *names)).join(F.broadcast(stated), "path", "left")
        nodes = nodes.withColumn("weight", F.coalesce("stated", F.pow("tokens", F.lit(flatten))))
        nodes = nodes.withColumn("given", F.lit(float(budget))) if given is None else nodes.join(given, parent)
        shared = share_budget(nodes, parent or [F.lit(0)])
        given = shared.select(*names, F.col("budget").alias("given"))
    return shared.select(*levels, "tokens", "budget")


def mix_sources(
    docs: DataFrame,
    levels: Mapping[str, Column | str],
    budget_share: float = 1.0,
    weights: Mapping[tuple[str, ...], float] | None = None,
    flatten: float = 0.7,
    max_epochs: float = 4.0,
    seed: int = 11,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """How often each row of ``docs`` (a stored table) belongs in the mixture.

    ``levels`` names the tree's levels from the root down and how to read them from a row (a column
    or an SQL expression). The
    budget is ``budget_share`` of all tokens (words). ``weights`` maps paths such as
    ``("web", "en")`` to weights among siblings; a node without one weighs its tokens to the
    power ``flatten``, which lifts small sources. No document occurs more than ``max_epochs``
    times, rounded up.

    Returns ``row_no``, ``id``, the levels, ``n_tokens`` and ``copies`` (0: left out). A null level
    is the branch "unknown". A null or empty text has no tokens and comes along with its leaf's
    first unfinished place in the order. Repeated rows and ids count each time.
    """
    names = list(levels)
    read = {name: F.expr(c) if isinstance(c, str) else c for name, c in levels.items()}
    branches = [F.coalesce(c.cast("string"), F.lit("unknown")).alias(name) for name, c in read.items()]
    n_tokens = F.coalesce(F.regexp_count(text_column, F.lit(r"\S+")), F.lit(0)).cast("long").alias("n_tokens")
    rows = stored(numbered(docs.select(F.col(id_column).alias("id"), *branches, n_tokens)))
    leaves = stored(rows.groupBy(*names).agg(F.sum("n_tokens").alias("tokens"), F.count(F.lit(1)).alias("rows")))
    total = leaves.agg(F.sum("tokens")).first()[0] or 0
    budgets = leaf_budgets(leaves, names, total * budget_share, weights or {}, flatten, max_epochs)

    epochs = F.coalesce(F.floor(F.col("budget") * (1 + 1e-12) / F.nullif("tokens", F.lit(0.0))), F.lit(0))
    plan = budgets.withColumn("epochs", epochs).withColumn("rest", F.col("budget") - F.col("epochs") * F.col("tokens"))
    plan = leaves.select(*names, "rows").join(plan, names).withColumn("slots", F.ceil(F.col("rows") / _SLOT_ROWS))
    plan = stored(plan.select(*names, "epochs", "rest", "slots"))

    # The order of the last epoch: slots of about a thousand documents, then places in a slot.
    drawn = F.pmod(F.xxhash64(F.lit(seed), "epochs", "row_no"), F.lit(1 << 40))
    placed = rows.join(maybe_broadcast(plan), names).withColumn("draw", drawn)
    placed = placed.withColumn("slot", F.floor(F.col("draw") * F.col("slots") / F.lit(1 << 40)).cast("long"))
    # Dealt anew by slot: what follows would otherwise take over the deal by leaf, and one leaf may hold
    # a third of all rows. It also lets adaptive execution split such a leaf in the join before.
    placed = placed.repartition(shuffle_parts(docs), *names, "slot")
    slots = placed.groupBy(*names, "slot").agg(F.sum("n_tokens").alias("in_slot"))
    earlier = Window.partitionBy(*names).orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = slots.withColumn("before", F.coalesce(F.sum("in_slot").over(earlier), F.lit(0)))
    within = Window.partitionBy(*names, "slot").orderBy("draw", "row_no").rowsBetween(Window.unboundedPreceding, 0)
    upto = F.col("before") + F.sum("n_tokens").over(within)
    return placed.join(stored(slots), [*names, "slot"]).select(
        "row_no", "id", *names, "n_tokens", (F.col("epochs") + (upto <= F.col("rest")).cast("int")).cast("int").alias("copies")
    )


def mixed_documents(docs: DataFrame, levels: Mapping[str, Column | str], **options) -> DataFrame:
    """The mixture itself: the rows of ``docs``, each as often as :func:`mix_sources` says."""
    copies = mix_sources(docs, levels, **options).where("copies > 0")
    copies = copies.select(F.col("row_no").alias("_mixed_row"), F.explode(F.sequence(F.lit(1), "copies")).alias("_copy"))
    joined = numbered(docs, "_row").join(copies, F.col("_row") == F.col("_mixed_row"))
    return joined.select(*[docs[c] for c in docs.columns])
