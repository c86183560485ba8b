"""Exact duplicates by merging sorted runs of text digests in a tree.

Every scan partition yields a run: its texts' digests in sorted order, equal ones already reduced
to the best row and a count. Runs then meet in rounds. In each round ``fan_in`` neighbouring runs
become one: they are dealt out by digest, merged in sorted order and reduced again, so a text that
fills a third of the table weighs one entry per run and no task holds a whole run of the tree.
The number of rounds grows with the logarithm of the number of partitions.

Two texts are equal when SHA-256, byte length and a second, independent hash agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerscope.llm.stored import numbered, shuffle_parts, stored, unused_name

_CHECKED = ["digest", "n_bytes", "second_hash"]


def normalised(text: Column) -> Column:
    """``text`` with every run of white space as one space; null counts as empty."""
    spaced = F.translate(F.coalesce(text, F.lit("")), "\t\n\x0b\x0c\r", "     ")
    return F.regexp_replace(spaced, " {2,}", " ")


def best_of_equal(rows: DataFrame, order: Column, fan_in: int = 16) -> DataFrame:
    """For each row, the row that stands for all rows of equal content, and how many there are.

    ``rows`` is a stored table with the columns ``row_no``, ``run`` (its partition) and the
    content's ``digest``, ``n_bytes`` and ``second_hash``. ``order`` is a sortable expression; the
    row with the smallest one is kept. Returns ``rows`` with ``best`` (that expression's value)
    and ``group_size``.
    """
    parts = shuffle_parts(rows)
    runs = rows.groupBy("run", *_CHECKED).agg(F.min(order).alias("best"), F.count(F.lit(1)).alias("n"))
    first = runs = stored(runs)
    last_run = runs.agg(F.max("run")).first()[0] or 0
    while last_run > 0:
        last_run //= fan_in
        dealt = runs.withColumn("run", F.floor(F.col("run") / fan_in).cast("int"))
        merged = dealt.repartition(parts, "run", "digest").sortWithinPartitions("run", *_CHECKED)
        runs = merged.groupBy("run", *_CHECKED).agg(F.min("best").alias("best"), F.sum("n").alias("n"))
    winners = stored(runs.select(*_CHECKED, "best", F.col("n").alias("group_size")))
    # Back down: each first run has an entry per text, and each row finds its own run's entry.
    per_run = stored(first.select("run", *_CHECKED).join(winners, _CHECKED))
    return rows.join(per_run, ["run", *_CHECKED])


def text_digests(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``row_no``, ``run``, the id and the digests of every normalised text, as a stored table."""
    text = normalised(F.col(text_column))
    named = numbered(docs.select(F.col(id_column).alias("id"), text.alias("plain")))
    return stored(
        named.select(
            "row_no",
            F.shiftright("row_no", 33).cast("int").alias("run"),
            "id",
            F.sha2("plain", 256).alias("digest"),
            F.octet_length("plain").alias("n_bytes"),
            F.xxhash64("plain").alias("second_hash"),
        )
    )


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of ``docs``: which row of equal text stays, and how many are equal.

    Returns ``row_no`` (see :func:`~ledgerscope.llm.stored.numbered`), ``id``, ``keep_id``,
    ``group_size``, ``kept`` and ``text_sha256``. Of equal texts the smallest id stays, null ids
    last; of rows that also share the id, the first row. Null, empty and all other texts are
    compared alike (null counts as empty). An empty table gives an empty result; other columns of
    ``docs``, whatever their names, are not read.
    """
    rows = text_digests(docs, id_column, text_column)
    order = F.struct(F.col("id").isNull().alias("last"), F.col("id").alias("id"), F.col("row_no").alias("row_no"))
    return best_of_equal(rows, order).select(
        "row_no",
        "id",
        F.col("best.id").alias("keep_id"),
        "group_size",
        (F.col("best.row_no") == F.col("row_no")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def without_exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` (a stored table) with one row of each group of equal texts, all columns as they were."""
    kept = exact_duplicates(docs, id_column, text_column).where("kept").select(F.col("row_no").alias("_kept_row"))
    row, kept_row = unused_name(docs, "row"), unused_name(docs, "kept_row")
    kept = kept.withColumnRenamed("_kept_row", kept_row)
    return numbered(docs, row).join(kept, F.col(row) == F.col(kept_row), "left_semi").drop(row)
