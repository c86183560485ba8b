"""One entry per analysis: ``job(spark, root) -> DataFrame``.

``root`` is the storage root holding the ledger tables (``<root>/chain_tx.parquet`` and so on);
each job reads only the tables it needs, with explicit schemas, and returns the lazy result.
Nothing runs until the caller writes, collects or counts the result.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerscope import schemas

from ledgerscope.plans import addresses as A
from ledgerscope.plans import audit as AU
from ledgerscope.plans import campaigns as CA
from ledgerscope.plans import contracts as C
from ledgerscope.plans import families as FA
from ledgerscope.plans import fees as FE
from ledgerscope.plans import funders as FU
from ledgerscope.plans import graph as GR
from ledgerscope.plans import ingest as I
from ledgerscope.plans import ledger as LE
from ledgerscope.plans import miners as M
from ledgerscope.plans import models as MD
from ledgerscope.plans import monthly as MO
from ledgerscope.plans import profile as PR
from ledgerscope.plans import refresh as RF
from ledgerscope.plans import reports as R
from ledgerscope.plans import scams as S
from ledgerscope.plans import series as SE
from ledgerscope.plans import tokens as T
from ledgerscope.plans import wallets as W
from ledgerscope.session import output_root, run_id
from ledgerscope.sinks import versioned
from ledgerscope.sinks.results import new_run_id, read_result, result_folder, write_pair_document, write_result
from ledgerscope.sources import (
    configure_object_store,
    load_dataset,
    read_blocks,
    read_contracts,
    read_export_lines,
    read_receipts,
    read_scams,
    read_transactions,
    table_path,
)
from ledgerscope.sources import lines as L


# Monthly activity -------------------------------------------------------------------------

def valid_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Valid transactions (with a block time) and their UTC month label; the base of every monthly analysis."""
    return MO.transactions_view(read_transactions(spark, root))


def monthly_tx_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of valid transactions per UTC calendar month."""
    return MO.monthly_tx_count(read_transactions(spark, root))


def monthly_avg_value(spark: SparkSession, root: str) -> DataFrame:
    """Mean value per valid transaction per month, zero values included (exact sum, one conversion)."""
    return MO.monthly_avg_value(read_transactions(spark, root))


def monthly_gas_price(spark: SparkSession, root: str) -> DataFrame:
    """Gas price total, transaction count and mean gas price per month."""
    return MO.monthly_gas_price(read_transactions(spark, root))


def monthly_value_total(spark: SparkSession, root: str) -> DataFrame:
    """Exact total value and count of valid transactions per month."""
    return MO.monthly_value_total(read_transactions(spark, root))


def daily_tx_count(spark: SparkSession, root: str) -> DataFrame:
    """Count and exact value of valid transactions per UTC day."""
    return MO.daily_tx_count(read_transactions(spark, root))


def monthly_growth(spark: SparkSession, root: str) -> DataFrame:
    """Month-over-month change in the number of valid transactions."""
    return MO.monthly_growth(read_transactions(spark, root))


def cumulative_value(spark: SparkSession, root: str) -> DataFrame:
    """Exact value per month and its running total since the first month."""
    return MO.cumulative_value(read_transactions(spark, root))


def empty_receiver_activity(spark: SparkSession, root: str) -> DataFrame:
    """Contract creations (no receiver) per month: count, gas and value."""
    return MO.empty_receiver_activity(read_transactions(spark, root))


def value_band_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Transactions per month and order of magnitude of value."""
    return MO.value_band_distribution(read_transactions(spark, root))


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Per month, transactions stored more than a day after their block time, and the largest delay."""
    return MO.late_arrivals(read_transactions(spark, root))


# Contracts --------------------------------------------------------------------------------

def top_contracts(spark: SparkSession, root: str) -> DataFrame:
    """The ten contract rows that received the most value, largest first."""
    return C.top_contracts(read_transactions(spark, root), read_contracts(spark, root))


def contract_value_totals(spark: SparkSession, root: str) -> DataFrame:
    """Exact value and count received by every paid contract row."""
    return C.contract_value_totals(read_transactions(spark, root), read_contracts(spark, root))


def monthly_contract_gas(spark: SparkSession, root: str) -> DataFrame:
    """Gas total, count and mean of transactions sent to contracts, per month."""
    return C.monthly_contract_gas(read_transactions(spark, root), read_contracts(spark, root))


def monthly_contract_value(spark: SparkSession, root: str) -> DataFrame:
    """Exact value and count of transactions sent to contracts, per month."""
    return C.monthly_contract_value(read_transactions(spark, root), read_contracts(spark, root))


def monthly_contract_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of each month's transactions whose receiver is a known contract."""
    return C.monthly_contract_share(read_transactions(spark, root), read_contracts(spark, root))


def contract_top_by_month(spark: SparkSession, root: str) -> DataFrame:
    """The three contracts that received the most value in each month."""
    return C.contract_top_by_month(read_transactions(spark, root), read_contracts(spark, root))


def token_contract_activity(spark: SparkSession, root: str) -> DataFrame:
    """Monthly calls to ERC-20 contracts: transactions, distinct senders and gas."""
    return C.token_contract_activity(read_transactions(spark, root), read_contracts(spark, root))


def dedupe_contracts(spark: SparkSession, root: str) -> DataFrame:
    """The contract list with one row per address."""
    return C.dedupe_contracts(read_contracts(spark, root))


def contract_deployments_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Contracts created per month (by creation block time), with token-standard counts."""
    return C.contract_deployments_monthly(read_contracts(spark, root), read_blocks(spark, root))


def contract_families(spark: SparkSession, root: str) -> DataFrame:
    """Contracts grouped by nearly equal functions: copies and variants of a template."""
    return FA.contract_families(read_contracts(spark, root))


def token_transfers(spark: SparkSession, root: str) -> DataFrame:
    """Token payments read out of contract calls: who sent how much of which token to whom."""
    return T.token_transfers(read_transactions(spark, root), read_contracts(spark, root), read_receipts(spark, root))


def contract_activity_shifts(spark: SparkSession, root: str) -> DataFrame:
    """The day on which each contract's use changed most."""
    return C.contract_activity_shifts(read_transactions(spark, root), read_contracts(spark, root))


# Miners and blocks ------------------------------------------------------------------------

def top_miners(spark: SparkSession, root: str) -> DataFrame:
    """The ten miners with the largest total size of valid blocks."""
    return M.top_miners(read_blocks(spark, root))


def top_miners_by_count(spark: SparkSession, root: str) -> DataFrame:
    """The ten miners with the most valid blocks, ranked."""
    return M.top_miners_by_count(read_blocks(spark, root))


def miner_share(spark: SparkSession, root: str) -> DataFrame:
    """Every miner's block bytes, block count and share of all bytes."""
    return M.miner_share(read_blocks(spark, root))


def miner_monthly_size(spark: SparkSession, root: str) -> DataFrame:
    """Total block size and block count per miner and month."""
    return M.miner_monthly_size(read_blocks(spark, root))


def miner_top_by_month(spark: SparkSession, root: str) -> DataFrame:
    """The three miners with the most block bytes in each month."""
    return M.miner_top_by_month(read_blocks(spark, root))


def monthly_block_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per month: valid blocks, total and mean size, and mean gas fill."""
    return M.monthly_block_stats(read_blocks(spark, root))


def block_interval_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per month: number, mean and largest gap between consecutive blocks."""
    return M.block_interval_stats(read_blocks(spark, root))


# Scams ------------------------------------------------------------------------------------

def monthly_scam_value(spark: SparkSession, root: str) -> DataFrame:
    """Value (units of 100 coins) and count sent to reported scam addresses, per category and month."""
    return S.monthly_scam_value(read_transactions(spark, root), read_scams(spark, root))


def scam_totals(spark: SparkSession, root: str) -> DataFrame:
    """Value (units of 100 coins) and count sent to each reported scam, per report id."""
    return S.scam_totals(read_transactions(spark, root), read_scams(spark, root))


def scam_ranking(spark: SparkSession, root: str) -> DataFrame:
    """The ten scam reports that received the most value, ranked."""
    return S.scam_ranking(read_transactions(spark, root), read_scams(spark, root))


def scam_category_totals(spark: SparkSession, root: str) -> DataFrame:
    """Exact value and count sent to scam addresses per category."""
    return S.scam_category_totals(read_transactions(spark, root), read_scams(spark, root))


def scam_category_normalised(spark: SparkSession, root: str) -> DataFrame:
    """Scam totals per category as spelled, next to those of the tidied category."""
    return S.scam_category_normalised(read_transactions(spark, root), read_scams(spark, root))


def exchange_flows(spark: SparkSession, root: str) -> DataFrame:
    """Monthly value into and out of the busiest addresses."""
    return A.exchange_flows(read_transactions(spark, root), read_contracts(spark, root))


def scam_status_totals(spark: SparkSession, root: str) -> DataFrame:
    """Exact value, count and reports paid per report status."""
    return S.scam_status_totals(read_transactions(spark, root), read_scams(spark, root))


def scam_activity_span(spark: SparkSession, root: str) -> DataFrame:
    """Per paid scam report: first and last payment, addresses used, payments."""
    return S.scam_activity_span(read_transactions(spark, root), read_scams(spark, root))


def scam_victims(spark: SparkSession, root: str) -> DataFrame:
    """Per paid scam report: distinct senders and exact value received."""
    return S.scam_victims(read_transactions(spark, root), read_scams(spark, root))


def shared_scam_addresses(spark: SparkSession, root: str) -> DataFrame:
    """Addresses listed under two or more scam reports, with the report ids."""
    return S.shared_scam_addresses(read_scams(spark, root))


def scam_unmatched_reports(spark: SparkSession, root: str) -> DataFrame:
    """Scam reports none of whose addresses ever received a valid transaction."""
    return S.scam_unmatched_reports(read_transactions(spark, root), read_scams(spark, root))


def scam_campaigns(spark: SparkSession, root: str) -> DataFrame:
    """Scam reports that share addresses, with what each such campaign took from how many victims."""
    return _written(CA.scam_campaigns(read_transactions(spark, root), read_scams(spark, root)), "scam_campaigns")


# Addresses --------------------------------------------------------------------------------

def top_receivers(spark: SparkSession, root: str) -> DataFrame:
    """The ten addresses that received the most value, ranked."""
    return A.top_receivers(read_transactions(spark, root))


def top_senders(spark: SparkSession, root: str) -> DataFrame:
    """The ten addresses that sent the most value, ranked."""
    return A.top_senders(read_transactions(spark, root))


def address_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per address: sent and received counts and values, first and last activity."""
    return A.address_activity(read_transactions(spark, root))


def heavy_hitter_receivers(spark: SparkSession, root: str) -> DataFrame:
    """Receivers taking at least 1% of all valid transactions, found with a frequent-items sketch."""
    return A.heavy_hitter_receivers(read_transactions(spark, root))


def approx_distinct_senders(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct senders per month (HyperLogLog sketch)."""
    return A.approx_distinct_senders(read_transactions(spark, root))


def gas_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile gas price per month."""
    return A.gas_price_quantiles(read_transactions(spark, root))


def pass_through_wallets(spark: SparkSession, root: str) -> DataFrame:
    """Wallets whose money leaves within a day of arriving, and how much of it."""
    return W.pass_through_wallets(read_transactions(spark, root))


def wallet_funders(spark: SparkSession, root: str) -> DataFrame:
    """Who paid each address first, and the source its first money is traced back to."""
    return FU.wallet_funders(read_transactions(spark, root))


# Ingest of export lines -------------------------------------------------------------------

def parse_transaction_lines(spark: SparkSession, root: str) -> DataFrame:
    """Typed transaction rows from the valid raw transaction export lines."""
    return L.parse_transaction_lines(read_export_lines(spark, root))


def parse_block_lines(spark: SparkSession, root: str) -> DataFrame:
    """Typed block rows from the valid raw block export lines."""
    return L.parse_block_lines(read_export_lines(spark, root))


def parse_contract_lines(spark: SparkSession, root: str) -> DataFrame:
    """Typed contract rows from raw contract lines with exactly six fields."""
    return L.parse_contract_lines(read_export_lines(spark, root))


def parse_scam_lines(spark: SparkSession, root: str) -> DataFrame:
    """Typed scam-report rows from raw scam lines with exactly eight fields."""
    return L.parse_scam_lines(read_export_lines(spark, root))


def quarantine_bad_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every rejected raw export line with the first reason it fails, kept in its own table.

    The rejected lines are written (partitioned by batch) under a fresh folder of the output
    root for review, and returned as read back from that table.
    """
    bad = L.quarantine_bad_lines(read_export_lines(spark, root))
    folder = f"{output_root(spark).rstrip('/')}/quarantine/{new_run_id()}-{uuid.uuid4().hex[:8]}"
    versioned.write_partitioned_once(bad, folder, "batch_id")
    return spark.read.schema(bad.schema).parquet(folder).select(*bad.columns)


def merge_transaction_batch(spark: SparkSession, root: str) -> DataFrame:
    """The transaction table after upserting the valid export lines by hash."""
    return _merge_job(spark, root, "transactions")


def merge_block_batch(spark: SparkSession, root: str) -> DataFrame:
    """The block table after upserting the valid export lines by block number."""
    return _merge_job(spark, root, "blocks")


def merge_contract_batch(spark: SparkSession, root: str) -> DataFrame:
    """The contract table after upserting the valid export lines by address."""
    return _merge_job(spark, root, "contracts")


def merge_scam_batch(spark: SparkSession, root: str) -> DataFrame:
    """The scam-report table after upserting the valid export lines by (id, address)."""
    return _merge_job(spark, root, "scams")


def _merge_job(spark: SparkSession, root: str, source: str) -> DataFrame:
    """Apply the export lines under ``root`` to a copy of the stored table, with quarantine.

    The merged table is committed as a new version under a fresh folder of the output root
    (the stored table under ``root`` is only read) and returned as read back from storage.
    """
    table = I.MERGES[source][0]
    work = f"{output_root(spark).rstrip('/')}/merges/{new_run_id()}-{uuid.uuid4().hex[:8]}"
    version = I.apply_batch(
        spark, f"{work}/tables", read_export_lines(spark, root), source, f"{work}/quarantine",
        initial=table_path(root, table),
    )
    return spark.read.schema(schemas.TABLES[table]).parquet(version)


def dedupe_transactions(spark: SparkSession, root: str) -> DataFrame:
    """One row per transaction hash: the most recently loaded placement."""
    return I.dedupe_transactions(read_transactions(spark, root))


def load_ledger_tables(spark: SparkSession, root: str) -> DataFrame:
    """Rows read and rows usable per ledger table under one storage root."""
    return I.ledger_table_counts(load_dataset(spark, root))


def ledger_audit(spark: SparkSession, root: str) -> DataFrame:
    """How many rows break each rule between the ledger tables; the rows are kept for review."""
    tables = load_dataset(spark, root) | {"chain_receipts": read_receipts(spark, root)}
    return AU.ledger_audit(tables, result_folder(output_root(spark), new_run_id(), "ledger_audit"))


def ledger_profile(spark: SparkSession, root: str) -> DataFrame:
    """How full, how varied and how large each column of the ledger tables is."""
    return PR.ledger_profile(load_dataset(spark, root) | {"chain_receipts": read_receipts(spark, root)})


def ledger_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Take the export lines into a new version of all ledger tables, and report what became of them.

    The tables under ``root`` are only read; the new ledger lies in a run folder of the output root.
    """
    folder = result_folder(output_root(spark), new_run_id(), "ledger")
    return LE.ingest_files(load_dataset(spark, root), read_export_lines(spark, root), folder, f"{folder}_quarantine")


def monthly_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Store the monthly activity, then bring it up to date with the new export lines."""
    tx, folder = read_transactions(spark, root), result_folder(output_root(spark), new_run_id(), "monthly_activity")
    RF.write_monthly_activity(tx, folder)
    return RF.refresh_monthly_activity(tx, read_export_lines(spark, root), folder, f"{folder}_quarantine")


# Reports and saved results ----------------------------------------------------------------

def _own_folder(spark: SparkSession, job: str) -> str:
    """The job's folder within the session's run, so that jobs of one run keep their results apart."""
    return f"{run_id(spark) or new_run_id()}/{job}"


def write_run_results(spark: SparkSession, root: str) -> DataFrame:
    """Computes the eight core analyses and writes each into its own folder of one run."""
    t = load_dataset(spark, root)
    return R.write_run_results(
        t["chain_tx"], t["chain_blocks"], t["chain_contracts"], t["scam_reports"], output_root(spark), run_id(spark)
    )


def monthly_activity_report(spark: SparkSession, root: str) -> DataFrame:
    """Monthly count and mean value, written as two results of one run."""
    return R.monthly_activity_report(read_transactions(spark, root), output_root(spark), _own_folder(spark, "monthly_activity_report"))


def top_contracts_report(spark: SparkSession, root: str) -> DataFrame:
    """Ranked top ten contract rows by value received, written for the run."""
    return R.top_contracts_report(
        read_transactions(spark, root), read_contracts(spark, root), output_root(spark), _own_folder(spark, "top_contracts_report")
    )


def top_miners_report(spark: SparkSession, root: str) -> DataFrame:
    """Ranked top ten miners by block bytes, written for the run."""
    return R.top_miners_report(read_blocks(spark, root), output_root(spark), _own_folder(spark, "top_miners_report"))


def gas_trends_report(spark: SparkSession, root: str) -> DataFrame:
    """Monthly gas price sums and contract gas sums, written as two results."""
    return R.gas_trends_report(
        read_transactions(spark, root), read_contracts(spark, root), output_root(spark), _own_folder(spark, "gas_trends_report")
    )


def scam_flows_report(spark: SparkSession, root: str) -> DataFrame:
    """Scam value per category and month, written with the per-report totals."""
    return R.scam_flows_report(read_transactions(spark, root), read_scams(spark, root), output_root(spark), _own_folder(spark, "scam_flows_report"))


def encode_result_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Monthly counts with their positional JSON pair text, one month per row."""
    return SE.encode_result_pairs(read_transactions(spark, root))


def read_pair_results(spark: SparkSession, root: str) -> DataFrame:
    """Save monthly counts as one pair document, then read the document back as rows."""
    tx = read_transactions(spark, root)
    folder = result_folder(output_root(spark), new_run_id(), "monthly_tx_count_pairs")
    write_pair_document(MO.monthly_tx_count(tx), "month", "tx_count", folder)
    return SE.month_pairs(spark, folder)


def monthly_series(spark: SparkSession, root: str) -> DataFrame:
    """Run the monthly activity report in the pair layout, then reload both documents."""
    out, run = output_root(spark), new_run_id()
    R.monthly_activity_report(read_transactions(spark, root), out, run, layout="pairs")
    return SE.monthly_series(
        spark,
        result_folder(out, run, "monthly_tx_count"),
        result_folder(out, run, "monthly_avg_value"),
    )


# Transfer graph ---------------------------------------------------------------------------

def scam_fund_tracing(spark: SparkSession, root: str) -> DataFrame:
    """Addresses reached from reported scam addresses in up to three transfers, with hop counts."""
    return GR.scam_fund_tracing(read_transactions(spark, root), read_scams(spark, root))


def address_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Connected components of the transfer graph, labelled by their smallest address."""
    return GR.address_clusters(read_transactions(spark, root))


def address_rank(spark: SparkSession, root: str) -> DataFrame:
    """PageRank of addresses in the transfer graph, links weighted by transfer counts."""
    return GR.address_rank(read_transactions(spark, root))


def core_wallets(spark: SparkSession, root: str) -> DataFrame:
    """How deep each address sits in the densely linked centre of the transfer graph."""
    return GR.core_wallets(read_transactions(spark, root))


def circular_transfers(spark: SparkSession, root: str) -> DataFrame:
    """Groups of addresses among which money can return to its sender within a month."""
    return GR.circular_transfers(read_transactions(spark, root))


# Models and sampling ----------------------------------------------------------------------

def gas_price_trend(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares trend of log10 monthly mean gas price: slope, intercept, r2."""
    return MD.gas_price_trend(read_transactions(spark, root))


def monthly_tx_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Forecast of monthly transaction counts for the six months after the data."""
    return MD.monthly_tx_forecast(read_transactions(spark, root))


def sample_transactions(spark: SparkSession, root: str) -> DataFrame:
    """A uniform one-percent sample of valid transactions in every month."""
    return MD.sample_transactions(read_transactions(spark, root))


def wallet_segments(spark: SparkSession, root: str) -> DataFrame:
    """Addresses in six groups of similar behaviour."""
    return MD.wallet_segments(read_transactions(spark, root))


def scam_address_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Likelihood score of being a scam address for every receiving address."""
    return MD.scam_address_scores(
        read_transactions(spark, root), read_scams(spark, root), read_contracts(spark, root)
    )


# Added analyses ----------------------------------------------------------------------------

def new_addresses_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Addresses active for the first time in each month, with the running total."""
    return A.new_addresses_monthly(read_transactions(spark, root))


def address_retention(spark: SparkSession, root: str) -> DataFrame:
    """Per month of first activity: how many of its addresses are active in each later month."""
    return A.address_retention(read_transactions(spark, root))


def miner_concentration(spark: SparkSession, root: str) -> DataFrame:
    """Per month: miners, top-1 and top-5 shares of block bytes, and the Herfindahl index."""
    return M.miner_concentration(read_blocks(spark, root))


def contract_call_share(spark: SparkSession, root: str) -> DataFrame:
    """Per month: transactions carrying call data, their share and their gas allowance."""
    return MO.contract_call_share(read_transactions(spark, root))


def scam_exposure_by_sender(spark: SparkSession, root: str) -> DataFrame:
    """Senders who paid reported scam addresses, with the value paid and its share of all they sent."""
    return S.scam_exposure_by_sender(read_transactions(spark, root), read_scams(spark, root))


# Fees and money flows ------------------------------------------------------------------------

def transaction_facts(spark: SparkSession, root: str) -> DataFrame:
    """One row per transaction with miner, kind of receiver, outcome and fee, stored by month."""
    facts = FE.transaction_facts(
        read_transactions(spark, root), read_receipts(spark, root), read_blocks(spark, root),
        read_contracts(spark, root), read_scams(spark, root),
    )
    return FE.write_by_month(facts, result_folder(output_root(spark), new_run_id(), "transaction_facts"))


def fee_report(spark: SparkSession, root: str) -> DataFrame:
    """Per month: fees paid, gas used of gas allowed, and what failed transactions wasted."""
    return _written(FE.fee_report(read_transactions(spark, root), read_receipts(spark, root)), "fee_report")


def miner_fee_income(spark: SparkSession, root: str) -> DataFrame:
    """Miners ranked by the transaction fees they earned."""
    return FE.miner_fee_income(
        read_transactions(spark, root), read_receipts(spark, root), read_blocks(spark, root)
    )


def scam_cashout_report(spark: SparkSession, root: str) -> DataFrame:
    """Where each scam report's addresses sent their money, and how widely used each destination is."""
    return _written(S.scam_cashout_report(read_transactions(spark, root), read_scams(spark, root)), "scam_cashout_report")


def export_text_run(spark: SparkSession, root: str) -> DataFrame:
    """All eight core analyses straight from raw export lines, written as one run."""
    return R.export_text_run(read_export_lines(spark, root), output_root(spark), _own_folder(spark, "export_text_run"))


def _written(result: DataFrame, name: str) -> DataFrame:
    """``result`` as written into a new run's folder."""
    spark = result.sparkSession
    return read_result(spark, write_result(result, output_root(spark), new_run_id(), name), result)
