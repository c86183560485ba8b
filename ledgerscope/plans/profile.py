"""Profile of every column: how full, how varied and how large."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType


def profile_table(rows: DataFrame, name: str, lg_k: int = 14, fan_in: int = 256) -> DataFrame:
    """One row per column of ``rows``: row count, nulls, estimated distinct values and bytes of text.

    Distinct values come from HyperLogLog sketches of the values' hashes (error about 0.8 %). They are
    merged in two steps, ``fan_in`` groups first, so no task receives a sketch from every other one.
    Text bytes are null for columns without texts; of a list, the texts in it count.
    """
    first, second = [F.count(F.lit(1)).alias("rows")], [F.coalesce(F.sum("rows"), F.lit(0)).alias("rows")]
    for i, field in enumerate(rows.schema):
        column, is_list = F.col(f"`{field.name}`"), isinstance(field.dataType, ArrayType)
        # Lists as JSON, since the hash of a list passes over nulls in it.
        value = F.when(column.isNotNull(), F.xxhash64(F.to_json(column) if is_list else column))
        first += [F.count(column).alias(f"filled_{i}"), F.hll_sketch_agg(value, lg_k).alias(f"sketch_{i}")]
        second += [
            F.coalesce(F.sum(f"filled_{i}"), F.lit(0)).alias(f"filled_{i}"),
            F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(f"sketch_{i}")), F.lit(0)).alias(f"distinct_{i}"),
        ]
        if isinstance(field.dataType.elementType if is_list else field.dataType, StringType):
            text = F.array_join(column, "") if is_list else column
            first.append(F.sum(F.octet_length(text).cast("long")).alias(f"bytes_{i}"))
            second.append(F.coalesce(F.sum(f"bytes_{i}"), F.lit(0)).alias(f"bytes_{i}"))
        else:
            second.append(F.lit(None).cast("long").alias(f"bytes_{i}"))
    partial = rows.withColumn("_group", F.spark_partition_id() % fan_in).groupBy("_group").agg(*first)
    columns = [
        F.struct(
            F.lit(name).alias("table_name"),
            F.lit(field.name).alias("column_name"),
            F.col("rows"),
            (F.col("rows") - F.col(f"filled_{i}")).alias("nulls"),
            F.col(f"distinct_{i}").alias("distinct_values"),
            F.col(f"bytes_{i}").alias("text_bytes"),
        )
        for i, field in enumerate(rows.schema)
    ]
    return partial.agg(*second).select(F.inline(F.array(*columns)))


def ledger_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """The profiles of all ``tables``, to decide which columns are worth keeping."""
    return reduce(DataFrame.unionByName, [profile_table(rows, name) for name, rows in tables.items()])
