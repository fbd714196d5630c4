"""Read-only reports over a data folder, one function per report.

Each function takes a Spark session and the folder holding the tables
(``card_txn``, ``feed_files``, ``prior_fact``, ...) and returns a DataFrame. Most work
runs when the caller acts on it; sizes are measured, and rows that several steps share
are materialised, at once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscope import schema as S
from spendscope.operators import (activity, alerts, audits, checks, history, modeling, refunds, scoring,
                                  segmentation, sketches, spikes)
from spendscope.operators.cleaning import clean_rows, impute_rejected_amounts
from spendscope.operators.ordering import keep_first, number_rows
from spendscope.operators.previous import Segments, segments_for
from spendscope.plans import daily
from spendscope.session import cut_lineage
from spendscope.sources import tables


def _clean(spark: SparkSession, folder: str, flag: bool = False) -> DataFrame:
    return clean_rows(tables.card_txn(spark, folder), flag=flag)


def _segments(*stored: DataFrame, key=("customer_id",)) -> Segments:
    """Segments for the previous-row step, from the few columns of its tables that set them."""
    columns = [t.select(*key, "txn_ts", "txn_id") for t in stored]
    return segments_for(reduce(DataFrame.unionAll, columns), key)


def _feed_segments(spark: SparkSession, folder: str) -> Segments:
    return _segments(tables.card_txn(spark, folder))


def _history_segments(spark: SparkSession, folder: str) -> Segments:
    return _segments(tables.card_txn(spark, folder), tables.prior_fact(spark, folder))


# --- cleaning rules -----------------------------------------------------------

def source_order(spark: SparkSession, folder: str) -> DataFrame:
    """Every feed row numbered 1..N by (source_file, source_line)."""
    feed = tables.card_txn(spark, folder).select("source_file", "source_line", "txn_id")
    return number_rows(feed, S.SOURCE_ORDER, name="source_rank")


def dedup_keep_first(spark: SparkSession, folder: str) -> DataFrame:
    """One row per transaction id: the first in delivery order."""
    return keep_first(tables.card_txn(spark, folder))


def impute_rejected(spark: SparkSession, folder: str) -> DataFrame:
    """Clean rows with missing rejected amounts set to 0.00 and an ``imputed`` marker."""
    deduped = keep_first(tables.card_txn(spark, folder))
    return impute_rejected_amounts(deduped, flag_column="imputed").select(
        "txn_id", "status", "amount_usd", "imputed")


def flag_unusual(spark: SparkSession, folder: str) -> DataFrame:
    """Every clean row with its unusual-amount flag."""
    return _clean(spark, folder, flag=True).select(
        "txn_id", "merchant_type", "amount_usd", "status", "is_unusual_amount")


def unusual_amount_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Clean rows carrying the unusual-amount flag, for review."""
    return (_clean(spark, folder, flag=True).where(F.col("is_unusual_amount"))
            .select("txn_id", "customer_id", "txn_ts", "amount_usd", "status"))


def missing_amount_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Missing amounts per status before and after the rejected-amount rule."""
    return audits.missing_amount_profile(keep_first(tables.card_txn(spark, folder)))


# --- star schema --------------------------------------------------------------

def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Customer dimension of the cleaned feed."""
    return modeling.customer_dim(_clean(spark, folder))


def dim_merchant(spark: SparkSession, folder: str) -> DataFrame:
    """Merchant-type dimension with ids by first appearance."""
    return modeling.merchant_dim(_clean(spark, folder))


def fact_transaction(spark: SparkSession, folder: str) -> DataFrame:
    """Fact table of the cleaned feed.

    The clean rows feed both the merchant dimension and the fact rows, so
    they are materialised once.
    """
    return modeling.build_star(cut_lineage(_clean(spark, folder, flag=True))).fact


# --- spend spikes ------------------------------------------------------------

def previous_approved_amount(spark: SparkSession, folder: str) -> DataFrame:
    """Approved clean rows with the customer's previous approved amount."""
    return spikes.previous_approved_amount(_clean(spark, folder), segments=_feed_segments(spark, folder))


def spend_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """The spend-spike report over the cleaned feed."""
    return spikes.spend_spikes(_clean(spark, folder), segments=_feed_segments(spark, folder))


def spend_spikes_report_missing(spark: SparkSession, folder: str) -> DataFrame:
    """The spend-spike report that also lists missing amounts after a known one."""
    return spikes.spend_spikes(_clean(spark, folder), missing_amount="report",
                               segments=_feed_segments(spark, folder))


def spike_predecessors(spark: SparkSession, folder: str) -> DataFrame:
    """Each spike with the approved transaction it was compared with."""
    return spikes.spike_predecessors(_clean(spark, folder), segments=_feed_segments(spark, folder))


def flag_and_spike_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Clean rows that are flagged, spikes, or both (clean rows computed once)."""
    return spikes.flag_and_spike_alerts(cut_lineage(_clean(spark, folder, flag=True)),
                                        segments=_feed_segments(spark, folder))


def customer_spike_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Spike count, largest factor and first spike time per customer."""
    return spikes.customer_spike_summary(_clean(spark, folder), segments=_feed_segments(spark, folder))


def spike_factor_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Spike counts for factors 2, 3, 5 and 10."""
    return spikes.spike_factor_sweep(_clean(spark, folder), segments=_feed_segments(spark, folder))


def spike_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Spikes within 7 days of the same customer's previous spike."""
    return spikes.spike_streaks(_clean(spark, folder), segments=_feed_segments(spark, folder))


def largest_spikes_top100(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 spikes with the largest factor, for triage."""
    return spikes.largest_spikes(_clean(spark, folder), n=100, segments=_feed_segments(spark, folder))


def stored_spend_spike_report(spark: SparkSession, folder: str) -> DataFrame:
    """The spend-spike report over the stored fact table, rows as stored."""
    fact = tables.prior_fact(spark, folder)
    return spikes.spend_spikes(fact, segments=_segments(fact))


def history_spend_spikes(spark: SparkSession, folder: str) -> DataFrame:
    """The spend-spike report over stored history merged with the cleaned feed."""
    return spikes.spend_spikes(_spend_history(spark, folder), segments=_history_segments(spark, folder))


def customer_daily_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer and date: approved count and total, rejected and flagged rows."""
    return audits.customer_daily_spend(_clean(spark, folder, flag=True))


def tied_approved_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Approved rows of one customer sharing a time, ordered only by id."""
    return audits.tied_approved_timestamps(_clean(spark, folder))


def suspected_double_charges(spark: SparkSession, folder: str) -> DataFrame:
    """Approved charges that repeat an equal one within 10 minutes under another id."""
    return alerts.suspected_double_charges(
        _clean(spark, folder), segments=_segments(tables.card_txn(spark, folder), key=alerts.SAME_CHARGE))


def approvals_after_rejections(spark: SparkSession, folder: str) -> DataFrame:
    """Approved rows right after three or more rejected attempts within 60 minutes."""
    return alerts.approvals_after_rejections(_clean(spark, folder), segments=_feed_segments(spark, folder))


def late_row_spike_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Spikes that appear or disappear when late rows are reported on their own date."""
    return daily.late_row_impact(daily.dated_feed(tables.card_txn(spark, folder), tables.feed_files(spark, folder)))


def daily_spend_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Approved spend by day and merchant type with subtotals, with and without repeated ids."""
    feed = tables.card_txn(spark, folder)
    return audits.daily_spend_totals(feed, keep_first(feed))


# --- approximate summaries ------------------------------------------------------

def approx_distinct_customers_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct customers per transaction date."""
    return sketches.approx_distinct_customers_by_day(_clean(spark, folder))


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, p95 and p99 of approved amounts per merchant type."""
    return sketches.approx_amount_quantiles(_clean(spark, folder))


def customer_spike_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer, over stored history merged with the cleaned feed: approved
    rows, spikes and spikes per approved row."""
    return spikes.customer_spike_rate(_spend_history(spark, folder),
                                      segments=_history_segments(spark, folder))


def customer_spend_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer, over stored history merged with the cleaned feed: approved
    count, total, approximate median amount and last approved time."""
    return sketches.customer_spend_profile(_spend_history(spark, folder))


def approx_top_spike_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customers with the most spend spikes."""
    return sketches.top_spike_customers(_clean(spark, folder), segments=_feed_segments(spark, folder))


# --- key checks and audits -------------------------------------------------------

def primary_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction ids repeated (or missing) in the delivered feed."""
    return checks.key_violations(tables.card_txn(spark, folder), "txn_id")


def foreign_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Stored fact rows whose customer or merchant id has no dimension row."""
    return checks.foreign_key_violations(tables.prior_fact(spark, folder),
                                         tables.prior_customer_dim(spark, folder),
                                         tables.prior_merchant_dim(spark, folder))


def stored_star_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated and missing primary keys of the stored star tables."""
    return checks.table_key_report([
        ("prior_fact", tables.prior_fact(spark, folder), "txn_id"),
        ("prior_customer_dim", tables.prior_customer_dim(spark, folder), "customer_id"),
        ("prior_merchant_dim", tables.prior_merchant_dim(spark, folder), "merchant_id")])


def duplicate_id_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Copies, versions and files of every repeated transaction id."""
    return audits.duplicate_id_conflicts(tables.card_txn(spark, folder))


def resend_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per re-sent transaction id, which fields differ between its copies."""
    return audits.resend_drift_report(tables.card_txn(spark, folder))


def pending_to_approved_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions first sent as pending and later re-sent as approved."""
    return audits.pending_to_approved_updates(tables.card_txn(spark, folder))


def status_domain_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Unexpected raw status values with their row counts."""
    return audits.status_domain_audit(tables.card_txn(spark, folder))


def merchant_type_domain_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Unexpected raw merchant types with their lengths and row counts."""
    return audits.merchant_type_domain_audit(tables.card_txn(spark, folder))


def prior_flag_recheck(spark: SparkSession, folder: str) -> DataFrame:
    """Stored fact rows whose stored flag disagrees with the flag rule."""
    return audits.prior_flag_recheck(tables.prior_fact(spark, folder),
                                     tables.prior_merchant_dim(spark, folder))


def file_quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivery file: rows, repeats, missing amounts, flags, late rows."""
    return audits.file_quality_summary(tables.card_txn(spark, folder))


def feed_manifest_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Announced files against arrived lines."""
    return audits.feed_manifest_reconciliation(tables.feed_files(spark, folder),
                                               tables.card_txn(spark, folder))


def late_file_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Files that landed after the 23:30 daily start on their business date."""
    return audits.late_file_deliveries(tables.feed_files(spark, folder))


def late_arriving_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows dated before the business date of their announced file."""
    return audits.late_arriving_rows(tables.card_txn(spark, folder),
                                     tables.feed_files(spark, folder))


# --- history ------------------------------------------------------------------

def _spend_history(spark: SparkSession, folder: str) -> DataFrame:
    """Stored history merged with the cleaned feed, with the columns that spend reports read."""
    return history.upsert_facts(tables.prior_fact(spark, folder), _clean(spark, folder),
                                ("txn_id", "customer_id", "txn_ts", "amount_usd", "status"))


def merchant_id_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Merchant types whose fresh id differs from the stored id."""
    return history.merchant_id_drift(tables.prior_merchant_dim(spark, folder),
                                     _clean(spark, folder))


def new_customers_in_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Feed customers the stored dimension lacks, with first time and row count."""
    return history.new_customers(_clean(spark, folder),
                                 tables.prior_customer_dim(spark, folder))


def _known_transactions(spark: SparkSession, folder: str, clean: DataFrame) -> DataFrame:
    """Clean rows plus stored rows of other ids; stored rows that are equal count once."""
    return history.upsert_facts(tables.prior_fact(spark, folder).distinct(), clean,
                                ("txn_id", "customer_id", "txn_ts", "amount_usd", "status"))


def customer_activity_features(spark: SparkSession, folder: str) -> DataFrame:
    """Each clean row with what its customer had done in the day and the month before it."""
    clean = cut_lineage(_clean(spark, folder))
    return activity.activity_features(clean, _known_transactions(spark, folder, clean),
                                      _history_segments(spark, folder))


def refund_matching(spark: SparkSession, folder: str) -> DataFrame:
    """Each refund with the charge it returns, over stored history and feed."""
    return refunds.refund_matching(_known_transactions(spark, folder, _clean(spark, folder)),
                                   _history_segments(spark, folder))


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Customers grouped into 8 segments by how often and how much they spend."""
    return segmentation.customer_segments(_known_transactions(spark, folder, _clean(spark, folder)))


# --- scoring --------------------------------------------------------------------

def spend_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Approved feed rows scored against each customer's stored spending history."""
    return scoring.spend_anomaly_scores(tables.prior_fact(spark, folder),
                                        _clean(spark, folder))
