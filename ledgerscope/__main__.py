"""Command line: run one analysis over a folder of ledger tables.

    python -m ledgerscope list
    python -m ledgerscope monthly_tx_count /data/ledger --show 50
    python -m ledgerscope export_text_run /data/export --input-format csv --output-root /data/runs
    python -m ledgerscope top_contracts s3a://bucket/ledger --output s3a://bucket/out/top --format parquet

Submit it to a cluster the usual way, for example
``spark-submit --py-files ledgerscope.zip -m ledgerscope ...`` or through a small driver script.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from ledgerscope import jobs
from ledgerscope.sources.tables import FORMATS


def available() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    }


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ledgerscope", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="analysis name, or 'list'")
    parser.add_argument("root", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("--output", help="write the result here instead of printing it")
    parser.add_argument("--format", default="json", choices=["json", "parquet", "csv"])
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", help="Spark master, for example local[8]")
    parser.add_argument(
        "--size-partitions", action="store_true", help="set shuffle partitions from the stored bytes"
    )
    parser.add_argument("--output-root", help="folder under which report jobs write their runs")
    parser.add_argument("--input-format", choices=FORMATS, help="csv reads raw text exports, <root>/<table>.csv")
    parser.add_argument("--run-id", help="name of the run's folder; the same id resumes a stopped run")
    args = parser.parse_args(argv)

    jobs_by_name = available()
    if args.job == "list":
        for name, fn in sorted(jobs_by_name.items()):
            doc = (inspect.getdoc(fn) or "").split("\n")[0]
            print(f"{name:32s} {doc}")
        return 0
    if args.job not in jobs_by_name or not args.root:
        parser.error("give a known job name and a tables root (see 'list')")

    from ledgerscope.session import INPUT_FORMAT_KEY, OUTPUT_ROOT_KEY, RUN_ID_KEY, build_session, size_shuffle_partitions

    spark = build_session(f"ledgerscope-{args.job}", args.master)
    for key, value in (
        (OUTPUT_ROOT_KEY, args.output_root), (RUN_ID_KEY, args.run_id), (INPUT_FORMAT_KEY, args.input_format)
    ):
        if value:
            spark.conf.set(key, value)
    if args.size_partitions:
        size_shuffle_partitions(spark, args.root)
    result = jobs_by_name[args.job](spark, args.root)
    if args.output:
        result.write.mode("errorifexists").format(args.format).save(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
