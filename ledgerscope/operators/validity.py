"""Row validity rules shared by every analysis.

A valid transaction has a block time; a valid block has a size. Invalid rows are ignored, and
repeated rows count each time (no deduplication happens here).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerscope.functions import month_start_of


def valid_transactions(tx: DataFrame) -> DataFrame:
    """Transactions with a non-null ``block_timestamp``, plus ``month_start`` (UTC month, DATE).

    The month is kept as a date for grouping (cheap fixed-width key); analyses turn it into a
    'YYYY-MM' label only after aggregating.
    """
    return tx.where(F.col("block_timestamp").isNotNull()).withColumn(
        "month_start", month_start_of("block_timestamp")
    )


def valid_blocks(blocks: DataFrame) -> DataFrame:
    """Blocks with a non-null ``size``, plus ``month_start`` of their UTC block time."""
    return blocks.where(F.col("size").isNotNull()).withColumn(
        "month_start", month_start_of("timestamp")
    )

