"""Per-run result folders and the positional pair-document layout.

``write_results`` saves each named result as JSON Lines with named columns under
``<root>/<run id>/<name>``. The default run id is the UTC start time ``yyyyMMddTHHmmssZ`` with a
random part (no colons, so the path works in Hadoop globs). A result whose folder is already committed is kept
as it is, so rerunning a stopped run with the same id completes only what is missing and never
touches another run's folders. No row cap is applied.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerscope.functions import pair_json
from ledgerscope.sinks import storage


def new_run_id() -> str:
    """UTC start time and a random part, so that runs started together never share folders."""
    return f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%SZ}-{uuid.uuid4().hex[:8]}"


def result_folder(root: str, run_id: str, name: str) -> str:
    return f"{root.rstrip('/')}/{run_id}/{name}"


def write_result(df: DataFrame, root: str, run_id: str, name: str) -> str:
    """Write one result unless this run already committed it; returns its folder.

    An uncommitted folder can only be left by an earlier, interrupted attempt of this same run
    id and is replaced.
    """
    spark = df.sparkSession
    folder = result_folder(root, run_id, name)
    if not storage.is_committed(spark, folder):
        df.write.mode("overwrite").json(folder)
    return folder


def read_result(spark: SparkSession, folder: str, like: DataFrame) -> DataFrame:
    """Read a written result back with the schema of the DataFrame that produced it."""
    return spark.read.schema(like.schema).json(folder)


def write_positional(df: DataFrame, shape: Column, root: str, run_id: str, name: str) -> str:
    """Write one result as a single positional JSON document unless already committed."""
    folder = result_folder(root, run_id, name)
    if not storage.is_committed(df.sparkSession, folder):
        doc = df.select(shape.alias("p")).agg(
            F.concat(F.lit("["), F.concat_ws(", ", F.collect_list("p")), F.lit("]")).alias("document")
        )
        doc.coalesce(1).write.mode("overwrite").text(folder)
    return folder


def write_results(
    results: dict[str, DataFrame],
    root: str,
    run_id: str | None = None,
    layout: str = "records",
    shapes: dict[str, Column] | None = None,
) -> tuple[str, list[tuple[str, int]]]:
    """Write every result of a run; returns the run id and (name, rows written) per result.

    ``layout='records'`` writes JSON Lines with named columns. ``layout='positional'`` writes
    each result as one JSON array document of positional rows built by ``shapes[name]`` (see
    :func:`ledgerscope.functions.positional_json`); a document is assembled in one task, so use
    it for results bounded by design.
    """
    run_id = run_id or new_run_id()
    written = []
    for name, df in results.items():
        if layout == "records":
            folder = write_result(df, root, run_id, name)
            rows = read_result(df.sparkSession, folder, df).count()
        elif layout == "positional":
            folder = write_positional(df, shapes[name], root, run_id, name)
            doc = df.sparkSession.read.text(folder, wholetext=True)
            rows = doc.select(F.size(F.from_json("value", "array<string>"))).first()[0]
        else:
            raise ValueError(f"unknown layout {layout!r}")
        written.append((name, rows))
    return run_id, written


def pair_document(df: DataFrame, key: str, number: str) -> DataFrame:
    """One row holding ``[[key, number], ...]`` as a single JSON document (unordered pairs).

    The document is one value by definition, so it is assembled in a single task; use it only
    for results bounded by design, such as one row per calendar month.
    """
    pairs = df.select(pair_json(key, number).alias("p"))
    return pairs.agg(
        F.concat(F.lit("["), F.concat_ws(",", F.collect_list("p")), F.lit("]")).alias("document")
    )


def write_pair_document(df: DataFrame, key: str, number: str, path: str) -> str:
    """Save :func:`pair_document` as a one-line text file under ``path``."""
    pair_document(df, key, number).coalesce(1).write.mode("errorifexists").text(path)
    return path
