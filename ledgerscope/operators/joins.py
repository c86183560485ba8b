"""Joining a large fact table to a dimension without trusting the dimension to be small.

Broadcasting is only safe for a side whose size is known. :func:`is_bounded` counts the rows, which
moves one number per task, and the dimension is projected to the few narrow columns a query needs before the check, so the bound on
rows is also a bound on bytes.

:func:`match_partials` joins facts to a dimension on an address and returns one partial row per
match for a later aggregation:

* small dimension: broadcast it and join the raw facts map-side; no fact row is shuffled.
* large dimension: pre-aggregate the facts by (join key, grouping keys) first, with map-side
  partial aggregation, so a hot receiver collapses to one row per task before any shuffle, then
  join the partials with a shuffle join (adaptive execution may still turn it into a broadcast
  at run time, and splits skewed partitions).

Either way the caller aggregates the partials with ``sum`` / ``min`` / ``max``; the result is the
same because a fact matching m dimension rows contributes m times in both plans.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscope.session import checkpoint_dir

DEFAULT_BROADCAST_ROWS = 250_000


def is_bounded(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (one count per task is shuffled)."""
    return df.count() <= max_rows


def maybe_broadcast(
    df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, bound_by: DataFrame | None = None
) -> DataFrame:
    """``df`` with a broadcast hint when it provably has at most ``max_rows`` rows.

    ``bound_by`` is a frame with at least as many rows as ``df`` that is cheap to count (for example the raw projection of a table whose distinct keys ``df`` holds): the check
    then needs no columns instead of running an aggregation that the query runs again.
    Beyond the bound the hint is left off and Spark plans a shuffle join (or converts it to a
    broadcast at run time from measured sizes when adaptive execution allows).
    """
    probe = df if bound_by is None else bound_by
    return F.broadcast(df) if is_bounded(probe, max_rows) else df


def match_partials(
    facts: DataFrame,
    dim: DataFrame,
    fact_key: str,
    dim_key: str,
    fact_keys: Sequence[str] = (),
    dim_cols: Sequence[str] = (),
    sums: Sequence[str] = (),
    mins: Sequence[str] = (),
    maxs: Sequence[str] = (),
    max_broadcast_rows: int | None = None,
    bound_by: DataFrame | None = None,
) -> DataFrame:
    """Partial aggregates of the facts that match a dimension row, one row per match group.

    Output columns: ``fact_keys``, ``dim_cols``, ``sum_<c>`` for ``sums``, ``min_<c>`` for
    ``mins``, ``max_<c>`` for ``maxs`` and ``n`` (number of matched facts). Keys compare as exact
    values; a null key matches nothing. ``bound_by`` is a cheap upper-bound frame for the row
    check (see :func:`maybe_broadcast`), needed when ``dim`` is itself an aggregation.
    """
    if max_broadcast_rows is None:
        max_broadcast_rows = DEFAULT_BROADCAST_ROWS
    dim_side = dim.select(F.col(dim_key).alias("_dim_key"), *dim_cols).where(
        F.col("_dim_key").isNotNull()
    )
    keys = [fact_key] + [k for k in fact_keys if k != fact_key]
    measures = (
        [F.col(c).alias(f"sum_{c}") for c in sums]
        + [F.col(c).alias(f"min_{c}") for c in mins]
        + [F.col(c).alias(f"max_{c}") for c in maxs]
    )
    if is_bounded(dim_side if bound_by is None else bound_by, max_broadcast_rows):
        joined = facts.join(F.broadcast(dim_side), F.col(fact_key) == F.col("_dim_key"))
        return joined.select(*fact_keys, *dim_cols, *measures, F.lit(1).cast("long").alias("n"))

    partial = facts.groupBy(*keys).agg(
        *[F.sum(c).alias(f"sum_{c}") for c in sums],
        *[F.min(c).alias(f"min_{c}") for c in mins],
        *[F.max(c).alias(f"max_{c}") for c in maxs],
        F.count(F.lit(1)).alias("n"),
    )
    # Adaptive execution splits a hot key only if no aggregation, such as a distinct, stands between
    # the join and its shuffle. The dimension is therefore stored first.
    checkpoint_dir(facts.sparkSession)
    joined = partial.join(dim_side.checkpoint(), F.col(fact_key) == F.col("_dim_key"))
    return joined.select(
        *fact_keys,
        *dim_cols,
        *[f"sum_{c}" for c in sums],
        *[f"min_{c}" for c in mins],
        *[f"max_{c}" for c in maxs],
        "n",
    )


def combine_partials(
    partials: DataFrame,
    keys: Sequence[str],
    sums: Sequence[str] = (),
    mins: Sequence[str] = (),
    maxs: Sequence[str] = (),
) -> DataFrame:
    """Final aggregation of :func:`match_partials` output: ``<c>`` totals and ``n`` per key."""
    return partials.groupBy(*keys).agg(
        *[F.sum(f"sum_{c}").alias(c) for c in sums],
        *[F.min(f"min_{c}").alias(f"min_{c}") for c in mins],
        *[F.max(f"max_{c}").alias(f"max_{c}") for c in maxs],
        F.sum("n").alias("n"),
    )
