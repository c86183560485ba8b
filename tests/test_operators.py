"""Building blocks on small inputs built here, including odd rows (nulls, ties, repeats)."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerscope.functions import month_label, utc_date, utc_month, value_band
from ledgerscope.operators import joins
from ledgerscope.operators.merge import first_per_key, upsert
from ledgerscope.operators.sampling import exact_stratified_sample
from ledgerscope.operators.topk import top_k, top_k_per_group
from ledgerscope.plans import contracts as C
from ledgerscope.plans import miners as M
from ledgerscope.plans import scams as S
from ledgerscope.sources import read_contracts, read_scams, read_transactions
from tests.compare import assert_same_rows
from tests.conftest import data_dir


def test_utc_boundaries_and_negative_times(spark):
    rows = [(1514764799,), (1514764800,), (0,), (-1,), (-86400,), (-86401,), (None,)]
    df = spark.createDataFrame(rows, "ts long")
    got = [tuple(r) for r in df.select(utc_date("ts"), utc_month("ts")).collect()]
    assert got == [
        (dt.date(2017, 12, 31), "2017-12"),
        (dt.date(2018, 1, 1), "2018-01"),
        (dt.date(1970, 1, 1), "1970-01"),
        (dt.date(1969, 12, 31), "1969-12"),
        (dt.date(1969, 12, 31), "1969-12"),
        (dt.date(1969, 12, 30), "1969-12"),
        (None, None),
    ]
    assert df.select(month_label(F.lit(dt.date(2019, 1, 31)))).first()[0] == "2019-01"


def test_value_band(spark):
    values = [0, 1, 9, 10, 99, 10**18, 10**18 - 1, 10**37]
    df = spark.createDataFrame([(Decimal(v),) for v in values], "v decimal(38,0)")
    assert [r[0] for r in df.select(value_band("v")).collect()] == [0, 1, 1, 2, 2, 19, 18, 38]


def test_top_k_ties_and_short_input(spark):
    df = spark.createDataFrame([("b", 5), ("a", 5), ("c", 7), ("d", None)], "k string, v int")
    got = [tuple(r) for r in top_k(df, [F.desc("v"), F.asc("k")], 3, rank_col="rank").collect()]
    assert got == [("c", 7, 1), ("a", 5, 2), ("b", 5, 3)]
    assert top_k(df, [F.desc("v"), F.asc("k")], 10).count() == 4


def test_top_k_per_group_fewer_than_k(spark):
    df = spark.createDataFrame(
        [("m1", "x", 3), ("m1", "y", 3), ("m1", "z", 1), ("m1", "w", 9), ("m2", "x", 1)], "g string, k string, v int"
    )
    got = sorted(tuple(r) for r in top_k_per_group(df, ["g"], [F.desc("v"), F.asc("k")], 3).collect())
    assert got == [("m1", "w", 9, 1), ("m1", "x", 3, 2), ("m1", "y", 3, 3), ("m2", "x", 1, 1)]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_large_dimension_path_equals_broadcast_path(spark, tables, monkeypatch):
    """With the broadcast bound forced to zero every dimension takes the shuffle path."""
    root = str(data_dir() / tables)
    tx, contracts, scams = read_transactions(spark, root), read_contracts(spark, root), read_scams(spark, root)
    small = {
        "monthly_contract_gas": C.monthly_contract_gas(tx, contracts).collect(),
        "contract_top_by_month": C.contract_top_by_month(tx, contracts).collect(),
        "token_contract_activity": C.token_contract_activity(tx, contracts).collect(),
        "monthly_contract_share": C.monthly_contract_share(tx, contracts).collect(),
        "top_contracts": C.top_contracts(tx, contracts).collect(),
        "monthly_scam_value": S.monthly_scam_value(tx, scams).collect(),
        "scam_activity_span": S.scam_activity_span(tx, scams).collect(),
        "scam_victims": S.scam_victims(tx, scams).collect(),
        "scam_unmatched_reports": S.scam_unmatched_reports(tx, scams).collect(),
    }
    monkeypatch.setattr(joins, "is_bounded", lambda df, n: False)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    large = {
        "monthly_contract_gas": C.monthly_contract_gas(tx, contracts),
        "contract_top_by_month": C.contract_top_by_month(tx, contracts),
        "token_contract_activity": C.token_contract_activity(tx, contracts),
        "monthly_contract_share": C.monthly_contract_share(tx, contracts),
        "top_contracts": C.top_contracts(tx, contracts),
        "monthly_scam_value": S.monthly_scam_value(tx, scams),
        "scam_activity_span": S.scam_activity_span(tx, scams),
        "scam_victims": S.scam_victims(tx, scams),
        "scam_unmatched_reports": S.scam_unmatched_reports(tx, scams),
    }
    try:
        for name, df in large.items():
            assert_same_rows(df, [tuple(r) for r in small[name]])
            text = df._jdf.queryExecution().executedPlan().toString()
            assert "BroadcastExchange" not in text and "SortMergeJoin" in text, name
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")


def test_match_partials_multiplicity_and_nulls(spark):
    facts = spark.createDataFrame(
        [("a", 1, 10), ("a", 1, 5), ("b", 2, 7), (None, 1, 100), ("c", 1, 1)], "to_address string, m int, value int"
    )
    dim = spark.createDataFrame([("a", "x"), ("a", "x"), ("b", "y"), (None, "z")], "address string, cat string")
    for bound in (0, 100):
        p = joins.match_partials(facts, dim, "to_address", "address", ["m"], ["cat"], ["value"], max_broadcast_rows=bound)
        got = sorted(tuple(r) for r in joins.combine_partials(p, ["m", "cat"], sums=["value"]).collect())
        assert got == [(1, "x", 30, 4), (2, "y", 7, 1)], bound


def test_first_per_key_nulls_first_and_ties(spark):
    df = spark.createDataFrame(
        [("h", 2, None), ("h", 2, "a"), ("h", 1, None), ("g", 5, "z"), ("g", 5, "z")], "k string, o int, t string"
    )
    got = sorted(tuple(r) for r in first_per_key(df, ["k"], [-F.col("o"), F.col("t")]).collect())
    assert got == [("g", 5, "z"), ("h", 2, None)]


def test_upsert_keeps_unmatched_repeats_and_skips_null_keys(spark):
    stored = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2), ("c", 3)], "k string, v int")
    t0 = dt.datetime(2019, 2, 1)
    updates = spark.createDataFrame(
        [("b", 20, t0, 1), ("b", 21, t0, 2), ("d", 4, t0, 3), (None, 9, t0, 4), ("c", 30, t0 + dt.timedelta(1), 5), ("c", 31, t0, 6)],
        "k string, v int, arrived_at timestamp, line_id long",
    )
    got = Counter(tuple(r) for r in upsert(stored, updates, ["k"], ["arrived_at", "line_id"]).collect())
    assert got == Counter({("a", 1): 2, ("b", 21): 1, ("c", 30): 1, ("d", 4): 1})


def test_block_intervals_across_buckets(spark):
    rows = [(n, t) for n, t in [(1, 100), (5, 130), (9, 200), (9, 200), (10, 260), (31, 400), (32, 450)]]
    blocks = spark.createDataFrame(rows, "number long, timestamp long")
    for width in (1, 3, 10, 10_000):
        got = sorted(tuple(r) for r in M.block_intervals(blocks, bucket_width=width).select("number", "interval").collect())
        assert got == [(5, 30), (9, 70), (10, 60), (31, 140), (32, 50)], width


def test_exact_sample_tiny_and_empty_strata(spark):
    df = spark.createDataFrame([("one", 1)] + [("many", i) for i in range(250)], "g string, i int")
    got = Counter(r.g for r in exact_stratified_sample(df, ["g"], 0.01, seed=3).collect())
    # 1% of 250 is 2.5, rounded half up as SQL's round does.
    assert got == Counter({"one": 1, "many": 3})
    empty = spark.createDataFrame([], "g string, i int")
    assert exact_stratified_sample(empty, ["g"], 0.01, seed=3).count() == 0


def test_shuffle_partitions_sized_from_stored_bytes(spark):
    from ledgerscope.session import size_shuffle_partitions

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        parts = size_shuffle_partitions(spark, str(data_dir() / "sf0.01"), bytes_per_partition=100_000)
        assert parts > 8 and spark.conf.get("spark.sql.shuffle.partitions") == str(parts)
        assert size_shuffle_partitions(spark, str(data_dir() / "sf0.01")) == 8
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_object_store_settings_of_the_session_stay(spark):
    from ledgerscope.sources import configure_object_store

    conf = spark.sparkContext._jsc.hadoopConfiguration()
    names = ["fs.s3a.connection.ssl.enabled", "fs.s3a.path.style.access"]
    before = {name: conf.get(name) for name in names}
    conf.set(names[0], "false")
    configure_object_store(spark)
    assert conf.get(names[0]) == "false" and conf.get(names[1]) == "true"
    configure_object_store(spark, encryption=True, path_style_access=False)
    assert conf.get(names[0]) == "true" and conf.get(names[1]) == "false"
    for name, value in before.items():
        conf.set(name, value) if value is not None else conf.unset(name)
