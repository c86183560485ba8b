"""The core analyses straight from raw export lines equal DuckDB over the same parsed lines."""

from __future__ import annotations

from ledgerscope.plans import contracts as C
from ledgerscope.plans import miners as M
from ledgerscope.plans import monthly as MO
from ledgerscope.plans import scams as S
from ledgerscope.plans.reports import MEASURES, export_text_run
from ledgerscope.sources import lines as LN
from ledgerscope.sources import read_export_lines
from tests.compare import assert_same_rows
from tests.conftest import duck_for

PARSED = {
    "chain_tx": LN.PARSE_TRANSACTION_LINES_SQL,
    "chain_blocks": LN.PARSE_BLOCK_LINES_SQL,
    "chain_contracts": LN.PARSE_CONTRACT_LINES_SQL,
    "scam_reports": LN.PARSE_SCAM_LINES_SQL,
}
CORE = {
    "monthly_tx_count": MO.MONTHLY_TX_COUNT_SQL,
    "monthly_avg_value": MO.MONTHLY_AVG_VALUE_SQL,
    "top_contracts": C.TOP_CONTRACTS_SQL,
    "top_miners": M.TOP_MINERS_SQL,
    "monthly_gas_price": MO.MONTHLY_GAS_PRICE_SQL,
    "monthly_contract_gas": C.MONTHLY_CONTRACT_GAS_SQL,
    "monthly_scam_value": S.MONTHLY_SCAM_VALUE_SQL,
    "scam_totals": S.SCAM_TOTALS_SQL,
}


def test_text_run_equals_parsed_tables(spark, sf001, tmp_path):
    con = duck_for(sf001)
    for name, sql in PARSED.items():
        con.execute(f"CREATE TABLE parsed_{name} AS {sql}")
    for name in PARSED:
        con.execute(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM parsed_{name}")
    result = export_text_run(read_export_lines(spark, str(sf001)), str(tmp_path), "first")
    want = []
    for name, sql in CORE.items():
        answer = con.execute(sql)
        names = [d[0] for d in answer.description]
        for row in answer.fetchall():
            row = dict(zip(names, row))
            item = next((str(row[c]) for c in ("address", "miner", "category", "scam_id") if c in row), None)
            measure = next((float(row[c]) for c in MEASURES if c in row), None)
            want.append((name, row.get("month"), item, measure, row.get("tx_count")))
    assert_same_rows(result, want)
    rejected = spark.read.parquet(str(tmp_path / "first" / "rejected_lines"))
    assert rejected.count() == con.execute(f"SELECT count(*) FROM ({LN.QUARANTINE_BAD_LINES_SQL})").fetchone()[0]
