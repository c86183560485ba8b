"""New export files of all kinds taken into the stored ledger in one go."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscope import schemas
from ledgerscope.operators.joins import maybe_broadcast
from ledgerscope.plans.ingest import MERGES, NEEDED, unkeyed_lines
from ledgerscope.session import checkpoint_dir
from ledgerscope.sinks import versioned
from ledgerscope.sources import lines as L

#: The key of each source's table.
KEYS = {"transactions": ["hash"], "blocks": ["number"], "contracts": ["address"], "scams": ["id", "address"]}


def _effect(stored: DataFrame, parsed: DataFrame, keys: list[str]) -> DataFrame:
    """How many distinct keys of the new rows the stored table lacks (``added``) and has (``replaced``)."""
    new = parsed.select(*keys).distinct().checkpoint()
    known = stored.select(*keys).join(maybe_broadcast(new), keys, "left_semi").distinct()
    marked = new.join(known.withColumn("known", F.lit(True)), keys, "left")
    return marked.agg(F.count_if(F.col("known").isNull()).alias("added"), F.count("known").alias("replaced"))


def ingest_files(initial: dict[str, DataFrame], lines: DataFrame, root: str, quarantine: str) -> DataFrame:
    """Merge export ``lines`` into the ledger stored under ``root`` and report on them per source.

    The four tables become one new version together. Before the first version, ``initial`` holds them.
    Rejected lines, and valid ones without a key (``missing_key``), go to ``quarantine`` by source and
    batch. A run that stopped leaves the ledger as it was and can be repeated; a second run with the
    same files adds nothing. The ledger takes one writer at a time.
    """
    spark = lines.sparkSession
    checkpoint_dir(spark)
    version = versioned.current_version(spark, root)
    review, merged, effects = [L.quarantine_bad_lines(lines)], {}, {}
    for source, keys in KEYS.items():
        table, merge = MERGES[source]
        stored = spark.read.schema(schemas.TABLES[table]).parquet(f"{version}/{table}") if version else initial[table]
        unkeyed = unkeyed_lines(lines, source, also=keys).checkpoint()
        review.append(unkeyed)
        keyed = lines.where(F.col("source") == source).join(maybe_broadcast(unkeyed.select("line_id")), "line_id", "left_anti")
        merged[table] = merge(stored, keyed)
        effects[source] = _effect(stored, NEEDED[source][0](keyed), keys).checkpoint()
    faults = reduce(DataFrame.unionByName, review).checkpoint()
    versioned.write_partitioned_once(faults, quarantine, "source", "batch_id")
    version = versioned.commit_together(merged, root)

    missing = F.col("reason") == "missing_key"
    reports = []
    for source, effect in effects.items():
        table = MERGES[source][0]
        own = F.col("source") == source
        rows = spark.read.schema(schemas.TABLES[table]).parquet(f"{version}/{table}")
        counts = [
            lines.where(own).agg(F.count(F.lit(1)).alias("lines")),
            faults.where(own).agg(F.count_if(~missing).alias("rejected"), F.count_if(missing).alias("unkeyed")),
            effect,
            rows.agg(F.count(F.lit(1)).alias("table_rows")),
        ]
        reports += [part.select(F.lit(source).alias("source"), "*") for part in counts]  # one row each
    parts = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), reports)
    return parts.groupBy("source").agg(*[F.max(c).alias(c) for c in parts.columns if c != "source"])


# DuckDB statement of the result over the raw tables, used by the tests.

def _source_sql(source: str, parsed: str) -> str:
    table, keys = MERGES[source][0], KEYS[source]
    has_key = " AND ".join(f"{c} IS NOT NULL" for c in {*NEEDED[source][1], *keys})
    same = " AND ".join(f"s.{k} = k.{k}" for k in keys)
    known = f"EXISTS (SELECT 1 FROM {table} s WHERE {same})"
    new = f"(SELECT DISTINCT {', '.join(keys)} FROM ({parsed}) p WHERE {has_key}) k"
    untouched = f"(SELECT count(*) FROM {table} s WHERE NOT EXISTS (SELECT 1 FROM {new} WHERE {same}))"
    return f"""
SELECT '{source}' AS source, (SELECT count(*) FROM export_lines WHERE source = '{source}') AS lines,
       (SELECT count(*) FROM ({L.QUARANTINE_BAD_LINES_SQL}) q WHERE source = '{source}') AS rejected,
       (SELECT count(*) FROM ({parsed}) p WHERE NOT ({has_key})) AS unkeyed,
       (SELECT count(*) FROM {new} WHERE NOT {known}) AS added, (SELECT count(*) FROM {new} WHERE {known}) AS replaced,
       {untouched} + (SELECT count(*) FROM {new}) AS table_rows"""


LEDGER_INGEST_SQL = " UNION ALL ".join(
    _source_sql(source, parsed)
    for source, parsed in {
        "transactions": L.PARSE_TRANSACTION_LINES_SQL,
        "blocks": L.PARSE_BLOCK_LINES_SQL,
        "contracts": L.PARSE_CONTRACT_LINES_SQL,
        "scams": L.PARSE_SCAM_LINES_SQL,
    }.items()
)
