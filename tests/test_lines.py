"""Line parsers and quarantine against the plain-Python rules, on the tables and on odd lines."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest

from ledgerscope.sources import lines as L
from ledgerscope.sources import read_export_lines
from tests import line_rules as R
from tests.compare import rows_of
from tests.conftest import data_dir

PARSERS = {
    "transactions": L.parse_transaction_lines,
    "blocks": L.parse_block_lines,
    "contracts": L.parse_contract_lines,
    "scams": L.parse_scam_lines,
}

# Made-up export lines for the test: headers, quoted commas, bad times, sizes and amounts.
TX_OK = "0xh1,1,0xb,10,0,0xf,0xt,25e+18,21000,2.5e10,0x, 1514764800,,,0"
ODD_LINES = [
    ("transactions", "hash,nonce,block_hash,block_number,transaction_index,from_address,to_address,value,gas,gas_price,input,block_timestamp,max_fee_per_gas,max_priority_fee_per_gas,transaction_type"),
    ("transactions", TX_OK),
    ("transactions", "0xh2,,0xb,x,0,0xf,,0,21000,1,0x,1514764799,,,"),
    ("transactions", "0xh3,1,0xb,10,0,0xf,0xt,1,21000,1,0x,1514764800.0,,,0"),
    ("transactions", "0xh4,1,0xb,10,0,0xf,0xt,1,21000,1,0x,n/a,,,0"),
    ("transactions", "0xh5,1,0xb,10,0,0xf,0xt,,21000,1,0x,1514764800,,,0"),
    ("transactions", "0xh6,1,0xb,10,0,0xf,0xt,0x1f,21000,1,0x,1514764800,,,0"),
    ("transactions", "0xh7,1,0xb,10,0,0xf,0xt,12..5,21000,1,0x,1514764800,,,0"),
    ("transactions", "0xh8,1,0xb,10,0,0xf,0xt,2.5e0,21000,1,0x,1514764800,,,0"),
    ("transactions", "0xh9,1,0xb,10,0,0xf,0xt,1,21000.5,1,0x,1514764800,,,0"),
    ("transactions", '0xh10,"a,b",0xb,10,0,0xf,0xt,1,21000,1,0x,1514764800,,,0'),
    ("transactions", "0xh11,1,0xb,10,0,0xf,0xt,1,21000,1,0x,1.5e9,,,0"),
    ("transactions", "0xh12,1,0xb,10,0,0xf,0xt,1,21000,1,0x,,,,0"),
    ("blocks", "number,hash,parent_hash,nonce,sha3_uncles,logs_bloom,transactions_root,state_root,receipts_root,miner,difficulty,total_difficulty,size,extra_data,gas_limit,gas_used,timestamp,transaction_count,base_fee_per_gas"),
    ("blocks", "5,0xh,0xp,0xn,0xu,0xl,0xt,0xs,0xr,0xm, 100 ,1e3,700,0x,8000000,10,1514764800,3,"),
    ("blocks", "6,0xh,0xp,0xn,0xu,0xl,0xt,0xs,0xr,0xm,1,2,,0x,8000000,10,1514764800,3,"),
    ("blocks", "7,0xh,0xp,0xn,0xu,0xl,0xt,0xs,0xr,0xm,1,2,700,0x,8000000,10,1514764800,3"),
    ("contracts", "address,bytecode,function_sighashes,is_erc20,is_erc721,block_number"),
    ("contracts", "0xc1,0x60,0xa9059cbb,true,false,42"),
    ("contracts", '0xc2,0x60,"0xa9059cbb,0x095ea7b3",true,false,42'),
    ("contracts", "0xc3,0x60,,yes,,n"),
    ("scams", "id,name,url,coin,category,subcategory,address,status"),
    ("scams", "9,name,,ETH,Phishing ,,0xAB ,Active"),
    ("scams", "10,a,b,http://x.test/a,b,ETH,Scam,,0xab,Offline"),
    ("other", "a,b"),
]


def _lines_frame(spark, items):
    t = dt.datetime(2019, 2, 1, tzinfo=dt.timezone.utc)
    rows = [(i, s, 0, i, line, t) for i, (s, line) in enumerate(items)]
    return spark.createDataFrame(
        rows, "line_id long, source string, batch_id long, line_no long, line string, arrived_at timestamp"
    )


def _check(spark, lines_df, items):
    quarantined = {r.line_id: r.reason for r in L.quarantine_bad_lines(lines_df).collect()}
    parsed_ids = set()
    for source, parse in PARSERS.items():
        got = {r[0]: list(r[2:]) for r in rows_of(parse(lines_df).collect())}
        want = {
            i: R.parse(s, line)
            for i, (s, line) in items
            if s == source and R.reason(s, line) is None
        }
        assert set(got) == set(want), source
        for i in want:
            assert [list(x) if isinstance(x, tuple) else x for x in got[i]] == want[i], (source, i)
        parsed_ids |= set(got)
    want_q = {i: R.reason(s, line) for i, (s, line) in items if R.reason(s, line) is not None}
    assert quarantined == want_q
    # Every line lands in exactly one output.
    assert parsed_ids.isdisjoint(quarantined)
    assert parsed_ids | set(quarantined) == {i for i, _ in items}


def test_odd_lines(spark):
    df = _lines_frame(spark, ODD_LINES)
    _check(spark, df, list(enumerate(ODD_LINES)))
    reasons = {r.line_id: r.reason for r in L.quarantine_bad_lines(df).collect()}
    assert reasons[0] == "bad_time" and reasons[3] == "bad_time" and reasons[11] == "bad_time"
    assert reasons[5] == "bad_amount" and reasons[8] == "bad_amount" and reasons[9] == "bad_amount"
    assert reasons[10] == "field_count" and reasons[15] == "bad_size" and reasons[16] == "field_count"
    tx = {r.line_id: r for r in L.parse_transaction_lines(df).collect()}
    assert tx[1].value == 25 * 10**18 and tx[1].gas_price == 25 * 10**9 and tx[1].block_timestamp == 1514764800
    assert tx[2].to_address is None and tx[2].nonce is None and tx[2].block_number is None


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_table_lines(spark, tables):
    df = read_export_lines(spark, str(data_dir() / tables))
    pdf = pd.read_parquet(data_dir() / tables / "export_lines.parquet")
    items = list(zip(pdf.line_id, zip(pdf.source, pdf.line)))
    _check(spark, df, items)


def test_duckdb_statements_on_odd_lines(spark):
    import duckdb

    from tests.compare import assert_same_rows

    df = _lines_frame(spark, ODD_LINES)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.register("lines_df", df.toPandas())
    con.execute("CREATE TABLE export_lines AS SELECT * FROM lines_df")
    for sql, fn in (
        (L.PARSE_TRANSACTION_LINES_SQL, L.parse_transaction_lines),
        (L.PARSE_BLOCK_LINES_SQL, L.parse_block_lines),
        (L.PARSE_CONTRACT_LINES_SQL, L.parse_contract_lines),
        (L.PARSE_SCAM_LINES_SQL, L.parse_scam_lines),
        (L.QUARANTINE_BAD_LINES_SQL, L.quarantine_bad_lines),
    ):
        assert_same_rows(fn(df), con.execute(sql).fetchall())
