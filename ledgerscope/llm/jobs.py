"""The training-data operators over the tables of one folder, one function per job."""

from __future__ import annotations

import os
import secrets
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscope.llm import exact_dedup, html_text, language_model, mixing, near_vectors, packing, pii, shingle_join, toxicity, vector_codes, warc
from ledgerscope.session import output_root

#: Levels of the source tree from the root down, as SQL expressions.
SOURCE_TREE = {
    "domain": "CASE WHEN length(text) >= 1500 THEN 'long-form' ELSE 'short-form' END",
    "language": "lang",
    "source": "source",
}

TOXIC_FROM = 0.7


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def _share_of_ids(id_column: str, parts: int) -> Column:
    """True for one in ``parts`` ids, chosen by a checksum: the rows to test a model on."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % parts == 1


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """How probable each document is under a model learned from four fifths of them."""
    docs = table(spark, root, "documents")
    scores = language_model.score_texts(docs, _share_of_ids("doc_id", 5))
    return scores.select(
        F.col("id").alias("doc_id"), "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """How often each document belongs in a mixture that lifts small languages and sources."""
    return mixing.mix_sources(table(spark, root, "documents"), SOURCE_TREE).select(
        F.col("id").alias("doc_id"), "domain", "language", "source", "n_tokens", "copies"
    )


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 85 % of their 4-word shingles."""
    groups = shingle_join.near_duplicate_groups(table(spark, root, "documents"), size=4, percent=85)
    return groups.select(F.col("id").alias("doc_id"), "n_shingles", "component_id")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity of each document, learned from the labels of two thirds of them."""
    docs = table(spark, root, "documents")
    held_out = _share_of_ids("doc_id", 3)
    memory = toxicity.learn_toxicity(docs, table(spark, root, "labels"), ~held_out)
    scored = toxicity.score_toxicity(docs, memory)
    return scored.select(
        F.col("id").alias("doc_id"),
        F.coalesce(F.crc32(F.col("id").cast("string").cast("binary")) % 3 == 1, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
        "evidence",
        "cosines",
    )


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Embeddings with another one within a cosine of 0.95, and their groups."""
    return near_vectors.near_vectors(table(spark, root, "embeddings")).withColumnRenamed("id", "vec_id")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    texts = html_text.extract_main_text(table(spark, root, "pages"))
    return texts.select(F.col("id").alias("page_id"), "url", "text", F.length("text").cast("long").alias("n_chars"))


def pseudonymised_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents with personal numbers, dates and addresses replaced.

    Without the setting ``ledgerscope.pseudonym.key`` each run draws a key of its own.
    """
    key = spark.conf.get("ledgerscope.pseudonym.key", None) or secrets.token_hex(16)
    return pii.with_pseudonyms(table(spark, root, "documents"), key)


def exact_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents with equal texts, and which of them stays."""
    rows = exact_dedup.exact_duplicates(table(spark, root, "documents"))
    return rows.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", "text_sha256")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """All pages written as WARC archives under the output root and read back."""
    folder = f"{output_root(spark).rstrip('/')}/warc-{uuid.uuid4().hex}"
    warc.write_archives(table(spark, root, "pages"), folder)
    return warc.read_archives(spark, folder, with_payload=False).select(
        F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents in training sequences of 2048 tokens."""
    packed = packing.pack_documents(table(spark, root, "documents"), tokenizer_file())
    return packed.drop("row_no").withColumnRenamed("id", "doc_id")


def compressed_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 16-byte code of every embedding, with its error and a digest of the codebooks."""
    coded, books = vector_codes.compress_vectors(table(spark, root, "embeddings"))
    return coded.withColumnRenamed("id", "vec_id").withColumn("codebooks_sha256", F.lit(books.sha256()))
