"""Top-k selection.

Global top-k is ``orderBy(...).limit(k)``, which Spark plans as ``TakeOrderedAndProject``: every
task keeps its own k best rows and only those reach the final merge, so no full sort happens.

Per-group top-k filters ``row_number() <= k``; Spark inserts a partial ``WindowGroupLimit``
before the shuffle, so each map task sends at most k rows per group however large the group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerscope.session import checkpoint_dir


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str | None = None) -> DataFrame:
    """The ``k`` first rows of ``df`` under ``order`` (a total order), optionally ranked 1..k."""
    best = df.orderBy(*order).limit(k)
    if rank_col is None:
        return best
    # The window sees at most k rows.
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """The ``k`` first rows of each group under ``order``, ranked 1..k within the group."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def rank_all(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Every row of ``df`` with its place, from 1, in the total order ``order``.

    Rows are dealt out by ranges of the order and stored, so that a row's place is its place in
    its range plus the rows of earlier ranges. No task sorts more than one range.
    """
    checkpoint_dir(df.sparkSession)
    ranges = df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).checkpoint(eager=True)
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    counts = ranges.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows"))
    starts = counts.select("_range", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return ranges.join(F.broadcast(starts), "_range").select(*df.columns, (F.col("_start") + place).alias(rank_col))
