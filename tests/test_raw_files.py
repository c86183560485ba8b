"""The core analyses on small raw export files with hand-computed answers."""

from __future__ import annotations

import pytest

from ledgerscope.plans import contracts as C
from ledgerscope.plans import miners as M
from ledgerscope.plans import monthly as MO
from ledgerscope.plans import scams as S
from ledgerscope.sources.raw import load_raw_dataset, raw_quarantine
from tests.compare import rows_of

# Made-up export files for the test. t1/t2 and t4/t5 straddle UTC month boundaries, t5 has no
# receiver, t6 differs from 0xa only by case and has an exponent-form value; the header, t7
# (non-integer time), t8 (14 fields) and t9 (quoted comma) are rejected.
TRANSACTIONS = """c0,c1,c2,c3,c4,c5,to_address,value,gas,gas_price,c10,block_timestamp,c12,c13,c14
t1,,,,,,0xa,100000000000000000000,21000,10,,1514764799,,,
t2,,,,,,0xa,300000000000000000000,50000,20,,1514764800,,,
t3,,,,,,0xb,200000000000000000000,30000,30,,1514764801,,,
t4,,,,,,0xc,400000000000000000000,21000,40,,1517443199,,,
t5,,,,,,,0,90000,50,,1517443200,,,
t6,,,,,,0xA,1e+20,21000,70,,1517443201,,,
t7,,,,,,0xa,1,1,1,,1514764800.0,,,
t8,,,,,,0xa,1,1,1,,1514764800,,
t9,"x,y",,,,,0xa,1,1,1,,1514764800,,,
"""
# 0xb is listed twice, 0xc is rejected for its quoted comma, 0xd receives nothing.
CONTRACTS = """address,c1,c2,c3,c4,c5
0xa,,,,,
0xb,,,,,
0xb,,,,,
0xc,,"s1,s2",,,
0xd,,,,,
"""
# 0xm1 and 0xm2 tie on bytes; the header, b5 (no size) and b6 (18 fields) are rejected.
BLOCKS = """c0,c1,c2,c3,c4,c5,c6,c7,c8,miner,c10,c11,size,c13,c14,c15,c16,c17,c18
b1,,,,,,,,,0xm1,,,500,,,,,,
b2,,,,,,,,,0xm2,,,700,,,,,,
b3,,,,,,,,,0xm1,,,200,,,,,,
b4,,,,,,,,,0xm3,,,100,,,,,,
b5,,,,,,,,,0xm3,,,,,,,,,
b6,,,,,,,,,0xm3,,,900,,,,,
"""
# Report 1 has two addresses, 0xa has two reports, 3 receives nothing, 4 has a quoted comma.
SCAMS = """id,c1,c2,c3,category,c5,address,c7
1,,,,Phishing,,0xa,
1,,,,Phishing,,0xb,
2,,,,Scamming,,0xa,
3,,,,Fake ICO,,0xz,
4,"a,b",,,Scamming,,0xc,
"""


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    d = tmp_path_factory.mktemp("raw")
    paths = {}
    for source, text in (("transactions", TRANSACTIONS), ("contracts", CONTRACTS), ("blocks", BLOCKS), ("scams", SCAMS)):
        p = d / f"{source}.csv"
        p.write_text(text)
        paths[source] = str(p)
    return paths, load_raw_dataset(spark, paths)


def _rows(df):
    return sorted(rows_of(df.collect()))


def test_core_analyses(tables):
    _, t = tables
    tx, contracts, blocks, scams = t["chain_tx"], t["chain_contracts"], t["chain_blocks"], t["scam_reports"]
    assert _rows(MO.monthly_tx_count(tx)) == [("2017-12", 1), ("2018-01", 3), ("2018-02", 2)]
    assert _rows(MO.monthly_avg_value(tx)) == [("2017-12", 1e20), ("2018-01", 3e20), ("2018-02", 5e19)]
    assert _rows(C.top_contracts(tx, contracts)) == [("0xa", 4e20), ("0xb", 2e20), ("0xb", 2e20)]
    assert _rows(M.top_miners(blocks)) == [("0xm1", 700), ("0xm2", 700), ("0xm3", 100)]
    assert [tuple(r) for r in M.top_miners(blocks).collect()] == [("0xm1", 700), ("0xm2", 700), ("0xm3", 100)]
    assert _rows(MO.monthly_gas_price(tx)) == [
        ("2017-12", 10.0, 1, 10.0), ("2018-01", 90.0, 3, 30.0), ("2018-02", 120.0, 2, 60.0)
    ]
    assert _rows(C.monthly_contract_gas(tx, contracts)) == [
        ("2017-12", 21000, 1, 21000.0), ("2018-01", 110000, 3, 110000 / 3)
    ]
    assert _rows(S.monthly_scam_value(tx, scams)) == [
        ("2017-12", "Phishing", 1.0, 1), ("2017-12", "Scamming", 1.0, 1),
        ("2018-01", "Phishing", 5.0, 2), ("2018-01", "Scamming", 3.0, 1),
    ]
    assert _rows(S.scam_totals(tx, scams)) == [(1, 6.0, 3), (2, 4.0, 2)]


def test_rejected_lines(spark, tables):
    paths, _ = tables
    reasons = sorted(r.reason for r in raw_quarantine(spark, paths["transactions"], "transactions").collect())
    assert reasons == ["bad_time", "bad_time", "field_count", "field_count"]
    assert sorted(r.reason for r in raw_quarantine(spark, paths["blocks"], "blocks").collect()) == [
        "bad_size", "bad_size", "field_count"
    ]
    assert [r.reason for r in raw_quarantine(spark, paths["contracts"], "contracts").collect()] == ["field_count"]
