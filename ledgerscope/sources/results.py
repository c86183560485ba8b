"""Readers for saved result documents in the positional pair layout.

A pair document is one JSON array of ``[key, number]`` pairs, in any order, usually on one
line. It is read whole (``wholetext``), parsed with ``from_json`` and exploded into rows; the
number keeps its exact text until it is cast, so counts and exponent-form means both survive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_pair_results(spark: SparkSession, path: str) -> DataFrame:
    """Rows ``(key, value)`` of every pair in the documents under ``path``."""
    docs = spark.read.text(path, wholetext=True)
    pairs = docs.select(F.explode(F.from_json("value", "array<array<string>>")).alias("p"))
    return pairs.select(
        F.col("p")[0].alias("key"), F.col("p")[1].cast("double").alias("value")
    )
