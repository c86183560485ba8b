"""Exact-size stratified sampling without replacement, with bounded groups.

For a stratum of n rows the sample holds exactly k = max(1, round(fraction * n)) rows, drawn
uniformly: every row gets a uniform key u from a seeded hash of its values and its number
among equal rows, and the k smallest keys win. Finding the k smallest
never sorts a whole stratum in one task:

1. Rows with u below a per-stratum threshold p (a few standard deviations above k/n) form a
   candidate set of about k rows; it is checkpointed so the keys are fixed.
2. Candidates fall into bins of about ``bin_rows`` expected rows; a small table of bin counts
   per stratum gives the bin holding the k-th key.
3. Bins below it are taken whole; only the boundary bin is ranked by u, and it holds about
   ``bin_rows`` rows.

If a stratum ever has fewer than k candidates (probability far below 1e-9 with the default
margin), the threshold grows and the stratum is drawn again, so the size stays exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerscope.operators.joins import maybe_broadcast
from ledgerscope.session import checkpoint_dir


def _with_copy_number(df: DataFrame) -> DataFrame:
    """``df`` with ``_copy``, which numbers equal rows from 1; different rows all have 1.

    Rows that occur more than once are found by a hash of their values. Only those are counted and
    then spread out again.
    """
    value = F.xxhash64(*df.columns).alias("_value")
    repeated = df.groupBy(value).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("_value").checkpoint()
    repeated = maybe_broadcast(repeated)
    hashed = df.select("*", value)
    single = hashed.join(repeated, "_value", "left_anti").select(*df.columns, F.lit(1).alias("_copy"))
    counted = hashed.join(repeated, "_value", "left_semi").groupBy(*df.columns).agg(F.count(F.lit(1)).cast("int").alias("n"))
    copies = counted.select(*df.columns, F.explode(F.sequence(F.lit(1), F.col("n"))).alias("_copy"))
    return single.unionByName(copies)


def exact_stratified_sample(
    df: DataFrame,
    strata: Sequence[str],
    fraction: float,
    seed: int,
    margin_sigmas: float = 8.0,
    bin_rows: int = 1000,
) -> DataFrame:
    """Exactly ``max(1, round(fraction * n))`` uniformly drawn rows of each stratum."""
    strata = list(strata)
    checkpoint_dir(df.sparkSession)
    # The key depends on the row alone, so the sample is the same however the input is split.
    numbered = _with_copy_number(df)
    drawn = F.pmod(F.xxhash64(F.lit(seed), *numbered.columns), F.lit(1 << 52))
    keyed = numbered.withColumn("_u", drawn / F.lit(float(1 << 52)))
    # One row per stratum, materialised once: the loop below and the joins read it repeatedly.
    sizes = (
        df.groupBy(*strata)
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_k", F.greatest(F.lit(1), F.round(F.col("_n") * F.lit(fraction))).cast("long"))
        .checkpoint(eager=True)
    )
    margin = margin_sigmas
    while True:
        limits = sizes.withColumn(
            "_p",
            F.least(
                F.lit(1.0),
                (F.col("_k") + F.lit(margin) * F.sqrt("_k") + F.lit(10.0)) / F.col("_n"),
            ),
        ).withColumn(
            "_bins", F.greatest(F.lit(1), F.ceil(F.col("_p") * F.col("_n") / F.lit(bin_rows)))
        )
        cand = (
            keyed.join(maybe_broadcast(limits), strata)
            .where(F.col("_u") < F.col("_p"))
            .withColumn("_bin", F.floor(F.col("_u") / F.col("_p") * F.col("_bins")))
            .checkpoint(eager=True)
        )
        bins = cand.groupBy(*strata, "_bin").agg(F.count(F.lit(1)).alias("_c"), F.first("_k").alias("_k"))
        w = Window.partitionBy(*strata).orderBy("_bin")
        cum = (
            bins.withColumn("_cum", F.sum("_c").over(w))
            .withColumn("_before", F.col("_cum") - F.col("_c"))
            .checkpoint(eager=True)
        )
        drawn_rows = cum.groupBy(*strata).agg(F.max("_cum").alias("_total"))
        short = sizes.join(drawn_rows, strata, "left").where(F.coalesce("_total", F.lit(0)) < F.col("_k"))
        if short.limit(1).count() == 0:
            break
        margin *= 2
    # Bins entirely below the k-th key are taken whole; the boundary bin is ranked.
    plan = cum.where(F.col("_before") < F.col("_k")).select(
        *strata,
        "_bin",
        F.when(F.col("_cum") <= F.col("_k"), F.lit(None).cast("long"))
        .otherwise(F.col("_k") - F.col("_before"))
        .alias("_take"),
    )
    chosen = cand.join(maybe_broadcast(plan), [*strata, "_bin"])
    whole = chosen.where(F.col("_take").isNull())
    edge = chosen.where(F.col("_take").isNotNull())
    ranked = edge.withColumn(
        "_r", F.row_number().over(Window.partitionBy(*strata, "_bin").orderBy("_u"))
    ).where(F.col("_r") <= F.col("_take"))
    cols = df.columns
    return whole.select(*cols).unionByName(ranked.select(*cols))
