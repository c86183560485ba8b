"""Keyed upserts and latest-row selection, written as aggregations and anti joins.

Picking one row per key uses ``min``/``max`` over a struct whose leading fields are the ordering
keys: it is an ordinary aggregate with a map-side partial step, so even a key holding a large
share of all rows is reduced inside each task before the shuffle, and no group is ever
materialised whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerscope.operators.joins import maybe_broadcast


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the row whose ``order`` tuple is smallest (ascending, nulls first).

    ``order`` must end in a tie-breaker that makes the choice deterministic; the full row is
    appended to the struct, so identical rows are interchangeable.
    """
    cols = df.columns
    packed = F.struct(
        *[o.alias(f"_o{i}") for i, o in enumerate(order)], *[F.col(c) for c in cols]
    )
    best = df.groupBy(*keys).agg(F.min(packed).alias("_best"))
    return best.select(*[F.col(f"_best.{c}").alias(c) for c in cols])


def latest_per_key(
    updates: DataFrame, keys: Sequence[str], newest_first: Sequence[str], nullable: Sequence[str] = ()
) -> DataFrame:
    """The update that is largest on ``newest_first`` for each key; null keys count only if ``nullable``."""
    for k in set(keys).difference(nullable):
        updates = updates.where(F.col(k).isNotNull())
    return first_per_key(updates, keys, [_negated(updates, c) for c in newest_first])


def upsert(
    stored: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    newest_first: Sequence[str],
    nullable: Sequence[str] = (),
) -> DataFrame:
    """Replace every stored row whose key appears in ``updates`` by the winning update.

    The winner per key is the update that is largest on ``newest_first`` (for example arrival
    time, then line id). Stored rows without an update are kept unchanged, repeats included;
    updates with a null key cannot be matched and are left out, except in ``nullable`` keys, where
    null is a value that matches null. ``updates`` must already carry
    the stored table's columns (plus the ordering columns).
    """
    winners = latest_per_key(updates, keys, newest_first, nullable)
    winner_keys = maybe_broadcast(winners.select(*keys).distinct(), bound_by=updates.select(*keys))
    renamed = winner_keys.toDF(*[f"_new_{k}" for k in keys])
    same = [stored[k].eqNullSafe(renamed[f"_new_{k}"]) for k in keys]
    kept = stored.join(renamed, same, "left_anti").select(*stored.columns)
    return kept.unionByName(winners.select(*stored.columns))


def _negated(df: DataFrame, col: str) -> Column:
    """A column that sorts ascending in the descending order of ``col``."""
    kind = dict(df.dtypes)[col]
    c = F.col(col)
    if kind.startswith("timestamp"):
        return -F.unix_micros(c)
    return -c
