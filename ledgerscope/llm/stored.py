"""Helpers shared by the training-data operators: stored intermediate results and row numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscope.session import checkpoint_dir


#: Spark's setting to delete a query's shuffle files when the query ends.
_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once to the session's shared checkpoint folder and read from there.

    Later steps then neither repeat the work nor depend on the executors that did it, so the
    shuffle files that led to the result are deleted at once.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    before = spark.conf.get(_CLEAN_UP, None)
    spark.conf.set(_CLEAN_UP, "true")
    try:
        return df.select("*").checkpoint(eager=True)  # a new plan takes up the setting
    finally:
        if before is None:
            spark.conf.unset(_CLEAN_UP)
        else:
            spark.conf.set(_CLEAN_UP, before)


def numbered(df: DataFrame, column: str = "row_no") -> DataFrame:
    """``df`` with a number that is unique per row and the same each time the table is read.

    Holds for stored tables (files, checkpoints), whose rows come in the same order in the same
    scan partitions. The operators use it to tell rows apart whose ids repeat or are null.
    """
    return df.withColumn(column, F.monotonically_increasing_id())


def shuffle_parts(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
