"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept. :func:`run` writes every stage's result as
Parquet and reads it again, so a failure costs one stage and each works on a stored table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscope.llm import exact_dedup, mixing, packing, shingle_join, toxicity
from ledgerscope.llm.jobs import SOURCE_TREE, TOXIC_FROM, table, tokenizer_file
from ledgerscope.session import output_root

#: The share of tokens that the mixture keeps. Documents aren't repeated: a small source that can't
#: fill its part leaves it to its siblings.
MIXTURE_SHARE = 0.9


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that aren't toxic."""
    memory = toxicity.learn_toxicity(docs, table(spark, sf_dir, "labels"), F.lit(True))
    return toxicity.without_toxic(docs, memory, TOXIC_FROM)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.without_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its 5-word shingles."""
    return shingle_join.without_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in the proportions of the target mixture."""
    return mixing.mixed_documents(docs, SOURCE_TREE, budget_share=MIXTURE_SHARE, max_epochs=1.0)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents with their places in training sequences."""
    packed = packing.pack_documents(docs, tokenizer_file())
    return packed.drop("row_no").withColumnRenamed("id", "doc_id")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; returns what the last one made."""
    folder = f"{output_root(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = table(spark, sf_dir, "documents")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
