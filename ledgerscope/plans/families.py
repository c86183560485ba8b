"""Families of contracts that offer nearly the same functions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscope.operators.graph import connected_components
from ledgerscope.operators.similar_sets import similar_set_links
from ledgerscope.session import checkpoint_dir


def contract_families(contracts: DataFrame, percent: int = 80) -> DataFrame:
    """Every contract address with its family (the smallest address in it) and the family's size.

    Two contracts are alike when ``percent`` of the functions that either has are shared; a family
    holds all that are connected by chains of alike contracts. A contract without functions is a
    family of its own. Most contracts copy a template exactly, so only one contract of each distinct
    set of functions is compared.
    """
    checkpoint_dir(contracts.sparkSession)
    named = contracts.where(F.col("address").isNotNull())
    functions = F.array_sort(F.array_distinct(F.flatten(F.collect_set(F.coalesce("known", F.array())))))
    sets = named.select("address", F.array_compact("function_sighashes").alias("known")).groupBy("address")
    owned = sets.agg(functions.alias("items")).checkpoint()
    templates = owned.where(F.size("items") > 0).groupBy("items").agg(F.min("address").alias("id")).checkpoint()
    links = similar_set_links(templates, percent)
    groups = connected_components(links, templates.select(F.col("id").alias("node")))
    labelled = templates.join(groups, F.col("id") == F.col("node")).select("items", F.col("label").alias("family"))
    joined = owned.join(labelled, "items", "left").select("address", F.coalesce("family", "address").alias("family"))
    sizes = joined.groupBy("family").agg(F.count(F.lit(1)).alias("family_size"))
    return joined.join(sizes, "family").select("address", "family", "family_size")
