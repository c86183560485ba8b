"""Each analysis equals its DuckDB statement on the sf0.01 tables and on the odd tables."""

from __future__ import annotations

import pytest

from ledgerscope import jobs
from ledgerscope.plans import addresses as A
from ledgerscope.plans import audit as AU
from ledgerscope.plans import campaigns as CA
from ledgerscope.plans import contracts as C
from ledgerscope.plans import fees as FE
from ledgerscope.plans import funders as FU
from ledgerscope.plans import graph as GR
from ledgerscope.plans import ingest as I
from ledgerscope.plans import ledger as LE
from ledgerscope.plans import miners as M
from ledgerscope.plans import models as MD
from ledgerscope.plans import monthly as MO
from ledgerscope.plans import refresh as RF
from ledgerscope.plans import reports as R
from ledgerscope.plans import scams as S
from ledgerscope.plans import series as SE
from ledgerscope.sources import lines as LN
from tests.compare import assert_same_rows
from tests.conftest import duck_for

CASES = [
    (jobs.valid_transactions, MO.TRANSACTIONS_VIEW_SQL),
    (jobs.monthly_tx_count, MO.MONTHLY_TX_COUNT_SQL),
    (jobs.monthly_avg_value, MO.MONTHLY_AVG_VALUE_SQL),
    (jobs.monthly_gas_price, MO.MONTHLY_GAS_PRICE_SQL),
    (jobs.monthly_value_total, MO.MONTHLY_VALUE_TOTAL_SQL),
    (jobs.daily_tx_count, MO.DAILY_TX_COUNT_SQL),
    (jobs.monthly_growth, MO.MONTHLY_GROWTH_SQL),
    (jobs.cumulative_value, MO.CUMULATIVE_VALUE_SQL),
    (jobs.empty_receiver_activity, MO.EMPTY_RECEIVER_ACTIVITY_SQL),
    (jobs.value_band_distribution, MO.VALUE_BAND_DISTRIBUTION_SQL),
    (jobs.late_arrivals, MO.LATE_ARRIVALS_SQL),
    (jobs.top_contracts, C.TOP_CONTRACTS_SQL),
    (jobs.contract_value_totals, C.CONTRACT_VALUE_TOTALS_SQL),
    (jobs.monthly_contract_gas, C.MONTHLY_CONTRACT_GAS_SQL),
    (jobs.monthly_contract_value, C.MONTHLY_CONTRACT_VALUE_SQL),
    (jobs.monthly_contract_share, C.MONTHLY_CONTRACT_SHARE_SQL),
    (jobs.contract_top_by_month, C.CONTRACT_TOP_BY_MONTH_SQL),
    (jobs.token_contract_activity, C.TOKEN_CONTRACT_ACTIVITY_SQL),
    (jobs.dedupe_contracts, C.DEDUPE_CONTRACTS_SQL),
    (jobs.contract_deployments_monthly, C.CONTRACT_DEPLOYMENTS_MONTHLY_SQL),
    (jobs.top_miners, M.TOP_MINERS_SQL),
    (jobs.top_miners_by_count, M.TOP_MINERS_BY_COUNT_SQL),
    (jobs.miner_share, M.MINER_SHARE_SQL),
    (jobs.miner_monthly_size, M.MINER_MONTHLY_SIZE_SQL),
    (jobs.miner_top_by_month, M.MINER_TOP_BY_MONTH_SQL),
    (jobs.monthly_block_stats, M.MONTHLY_BLOCK_STATS_SQL),
    (jobs.block_interval_stats, M.BLOCK_INTERVAL_STATS_SQL),
    (jobs.monthly_scam_value, S.MONTHLY_SCAM_VALUE_SQL),
    (jobs.scam_totals, S.SCAM_TOTALS_SQL),
    (jobs.scam_ranking, S.SCAM_RANKING_SQL),
    (jobs.scam_category_totals, S.SCAM_CATEGORY_TOTALS_SQL),
    (jobs.scam_status_totals, S.SCAM_STATUS_TOTALS_SQL),
    (jobs.scam_activity_span, S.SCAM_ACTIVITY_SPAN_SQL),
    (jobs.scam_victims, S.SCAM_VICTIMS_SQL),
    (jobs.shared_scam_addresses, S.SHARED_SCAM_ADDRESSES_SQL),
    (jobs.scam_unmatched_reports, S.SCAM_UNMATCHED_REPORTS_SQL),
    (jobs.top_receivers, A.TOP_RECEIVERS_SQL),
    (jobs.top_senders, A.TOP_SENDERS_SQL),
    (jobs.address_activity, A.ADDRESS_ACTIVITY_SQL),
    (jobs.load_ledger_tables, I.LOAD_LEDGER_TABLES_SQL),
    (jobs.dedupe_transactions, I.DEDUPE_TRANSACTIONS_SQL),
    (jobs.gas_price_trend, MD.GAS_PRICE_TREND_SQL),
    (jobs.monthly_activity_report, R.MONTHLY_ACTIVITY_REPORT_SQL),
    (jobs.top_contracts_report, R.TOP_CONTRACTS_REPORT_SQL),
    (jobs.top_miners_report, R.TOP_MINERS_REPORT_SQL),
    (jobs.gas_trends_report, R.GAS_TRENDS_REPORT_SQL),
    (jobs.scam_flows_report, R.SCAM_FLOWS_REPORT_SQL),
    (jobs.write_run_results, R.WRITE_RUN_RESULTS_SQL),
    (jobs.encode_result_pairs, SE.ENCODE_RESULT_PAIRS_SQL),
    (jobs.read_pair_results, SE.READ_PAIR_RESULTS_SQL),
    (jobs.monthly_series, SE.MONTHLY_SERIES_SQL),
    (jobs.new_addresses_monthly, A.NEW_ADDRESSES_MONTHLY_SQL),
    (jobs.address_retention, A.ADDRESS_RETENTION_SQL),
    (jobs.miner_concentration, M.MINER_CONCENTRATION_SQL),
    (jobs.contract_call_share, MO.CONTRACT_CALL_SHARE_SQL),
    (jobs.scam_exposure_by_sender, S.SCAM_EXPOSURE_BY_SENDER_SQL),
    (jobs.parse_transaction_lines, LN.PARSE_TRANSACTION_LINES_SQL),
    (jobs.parse_block_lines, LN.PARSE_BLOCK_LINES_SQL),
    (jobs.parse_contract_lines, LN.PARSE_CONTRACT_LINES_SQL),
    (jobs.parse_scam_lines, LN.PARSE_SCAM_LINES_SQL),
    (jobs.scam_category_normalised, S.SCAM_CATEGORY_NORMALISED_SQL),
    (jobs.exchange_flows, A.EXCHANGE_FLOWS_SQL),
    (jobs.transaction_facts, FE.TRANSACTION_FACTS_SQL),
    (jobs.fee_report, FE.FEE_REPORT_SQL),
    (jobs.miner_fee_income, FE.MINER_FEE_INCOME_SQL),
    (jobs.scam_cashout_report, S.SCAM_CASHOUT_REPORT_SQL),
    (jobs.quarantine_bad_lines, LN.QUARANTINE_BAD_LINES_SQL),
    (jobs.merge_transaction_batch, I.MERGE_TRANSACTION_BATCH_SQL),
    (jobs.merge_block_batch, I.MERGE_BLOCK_BATCH_SQL),
    (jobs.merge_contract_batch, I.MERGE_CONTRACT_BATCH_SQL),
    (jobs.merge_scam_batch, I.MERGE_SCAM_BATCH_SQL),
    (jobs.contract_activity_shifts, C.CONTRACT_ACTIVITY_SHIFTS_SQL),
    (jobs.ledger_audit, AU.LEDGER_AUDIT_SQL),
    (jobs.monthly_refresh, RF.MONTHLY_REFRESH_SQL),
    (jobs.scam_fund_tracing, GR.SCAM_FUND_TRACING_SQL),
    (jobs.scam_campaigns, CA.SCAM_CAMPAIGNS_SQL),
    (jobs.wallet_funders, FU.WALLET_FUNDERS_SQL),
    (jobs.ledger_ingest, LE.LEDGER_INGEST_SQL),
    (jobs.address_clusters, GR.ADDRESS_CLUSTERS_SQL),
]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_statement(spark, job, sql, tables):
    from tests.conftest import data_dir

    root = data_dir() / tables
    want = duck_for(root).execute(sql).fetchall()
    assert_same_rows(job(spark, str(root)), want)
