"""Command line for the streaming jobs.

    python -m ledgerscope.streaming monthly_activity --source /landing/tx --out /results/monthly \\
        --checkpoint /checkpoints/monthly [--tables /data/ledger] [--continuous]

By default the job consumes what has landed and stops (a scheduled incremental run); with
``--continuous`` it keeps running on a 30-second trigger. ``--tables`` names the table root that
holds the static contract or scam-report table for the jobs that join one. ``--show`` prints the
job's current result after the run.
"""

from __future__ import annotations

import argparse
import sys

from ledgerscope.session import build_session
from ledgerscope.sources import read_contracts, read_scams
from ledgerscope.streaming import jobs as SJ

JOBS = ("monthly_activity", "contract_gas", "miner_totals", "scam_alerts", "wallet_sessions", "line_ingest")


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="ledgerscope.streaming")
    p.add_argument("job", choices=JOBS)
    p.add_argument("--source", required=True, help="landing folder of Parquet files")
    p.add_argument("--out", required=True, help="result folder (typed rows for line_ingest)")
    p.add_argument("--checkpoint", required=True, help="progress folder of this job")
    p.add_argument("--quarantine", help="rejected-line folder (line_ingest)")
    p.add_argument("--tables", help="table root with chain_contracts / scam_reports")
    p.add_argument("--max-files", type=int, help="files per micro-batch")
    p.add_argument("--continuous", action="store_true")
    p.add_argument("--show", type=int, default=0)
    p.add_argument("--master")
    a = p.parse_args(argv)

    if a.job in ("contract_gas", "scam_alerts") and not a.tables:
        p.error(f"{a.job} needs --tables")
    if a.job == "line_ingest" and not a.quarantine:
        p.error("line_ingest needs --quarantine")
    spark = build_session(f"ledgerscope-stream-{a.job}", a.master)
    now = not a.continuous
    if a.job == "monthly_activity":
        q = SJ.start_monthly_activity(spark, a.source, a.out, a.checkpoint, a.max_files, now)
    elif a.job == "contract_gas":
        q = SJ.start_contract_gas(spark, a.source, read_contracts(spark, a.tables), a.out, a.checkpoint, a.max_files, now)
    elif a.job == "miner_totals":
        q = SJ.start_miner_totals(spark, a.source, a.out, a.checkpoint, a.max_files, now)
    elif a.job == "wallet_sessions":
        q = SJ.start_wallet_sessions(spark, a.source, a.out, a.checkpoint, a.max_files, now)
    elif a.job == "scam_alerts":
        q = SJ.start_scam_alerts(spark, a.source, read_scams(spark, a.tables), a.out, a.checkpoint, a.max_files, now)
    else:
        q = SJ.start_line_ingest(spark, a.source, a.out, a.quarantine, a.checkpoint, a.max_files, now)
    q.awaitTermination()
    if a.show:
        readers = {
            "monthly_activity": SJ.read_monthly_activity,
            "contract_gas": SJ.read_contract_gas,
            "miner_totals": SJ.read_miner_totals,
            "scam_alerts": SJ.read_scam_alerts,
            "wallet_sessions": SJ.read_wallet_sessions,
            "line_ingest": SJ.read_ingested_transactions,
        }
        readers[a.job](spark, a.out).show(a.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
