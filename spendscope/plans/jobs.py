"""Jobs that write tables, as functions of (spark, folder).

``folder`` holds the input tables. Each call writes into a new folder under
the cluster's shared checkpoint folder (``spark.checkpoint.dir``), never into
the input folder and never into a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from spendscope.operators import alerts
from spendscope.operators.cleaning import clean_rows
from spendscope.operators.modeling import build_star, rejoin_star
from spendscope.operators.previous import segments_for
from spendscope.plans import daily, history_jobs, ingest, nightly, repair, version_store
from spendscope.session import cut_lineage, scratch_path
from spendscope.sources import sinks, tables


def daily_run(spark: SparkSession, folder: str) -> DataFrame:
    """Full daily run over all delivered lines; returns the stored report."""
    return daily.run_daily(tables.card_txn(spark, folder), scratch_path(spark, "daily"))


def daily_run_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Daily run stopped after its first writes and started again; stored report."""
    return daily.run_daily_with_restart(tables.card_txn(spark, folder),
                                        scratch_path(spark, "daily-restart"))


def daily_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """One independent daily report per business date, all stored together."""
    return daily.run_backfill(spark, tables.card_txn(spark, folder),
                              tables.feed_files(spark, folder),
                              scratch_path(spark, "backfill"))


def clean_and_model_star(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the feed, store its two dimensions and fact table; return the stored fact.

    The clean rows are materialised once and feed all three tables.
    """
    target = scratch_path(spark, "star")
    star = build_star(cut_lineage(clean_rows(tables.card_txn(spark, folder), flag=True)))
    sinks.write_star_parquet(star, target)
    return sinks.read_stored(spark, target, "fact_transaction")


def validated_star_load(spark: SparkSession, folder: str) -> DataFrame:
    """Checked load of the star; returns the stored fact table."""
    return daily.validated_star_load(tables.card_txn(spark, folder),
                                     scratch_path(spark, "star"))


def star_parquet_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Star written to Parquet twice, read back and rejoined."""
    target = scratch_path(spark, "star-parquet")
    star = daily.build_checked_star(tables.card_txn(spark, folder))
    sinks.write_star_parquet(star, target)
    sinks.write_star_parquet(star, target)
    return rejoin_star(sinks.read_star_parquet(spark, target))


def embedded_database_url() -> str:
    """URL of a new in-memory Derby database, visible only inside this JVM.

    Fit for local runs and tests only: on a cluster pass a real database URL
    to :func:`spendscope.sources.sinks.write_star_jdbc` instead.
    """
    return f"jdbc:derby:memory:spendscope_{uuid.uuid4().hex};create=true"


DERBY_DRIVER = "org.apache.derby.iapi.jdbc.AutoloadedDriver"


def star_jdbc_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Star loaded over JDBC twice (embedded database), read back and rejoined."""
    url = embedded_database_url()
    props = {"driver": DERBY_DRIVER}
    star = daily.build_checked_star(tables.card_txn(spark, folder))
    sinks.write_star_jdbc(star, url, props)
    sinks.write_star_jdbc(star, url, props)
    return rejoin_star(sinks.read_star_jdbc(spark, url, props))


def _store(spark: SparkSession, folder: str, *names: str) -> str:
    """A new store seeded with the named tables only."""
    prior = {"fact": tables.prior_fact, "dim_customer": tables.prior_customer_dim,
             "dim_merchant": tables.prior_merchant_dim}
    store = scratch_path(spark, "store")
    history_jobs.seed_store(store, **{name: prior[name](spark, folder) for name in names})
    return store


def fact_history_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Stored history with the cleaned feed merged in by id, written back."""
    return history_jobs.upsert_fact_history(spark, tables.card_txn(spark, folder),
                                            _store(spark, folder, "fact", "dim_merchant"))


def fact_history_append_new_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Stored history with the feed's new ids appended, written back."""
    return history_jobs.append_fact_history(spark, tables.card_txn(spark, folder),
                                            _store(spark, folder, "fact", "dim_merchant"))


def merchant_dim_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Stored merchant dimension extended with the feed's new types, written back."""
    return history_jobs.merge_merchant_dim(spark, tables.card_txn(spark, folder),
                                           _store(spark, folder, "dim_merchant"))


def customer_dim_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Stored customer dimension extended with the feed's customers, written back."""
    return history_jobs.merge_customer_dim(spark, tables.card_txn(spark, folder),
                                           _store(spark, folder, "dim_customer"))


def csv_feed_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows of the raw delivery files that parse completely."""
    result = ingest.ingest_feed(spark, tables.feed_lines(spark, folder),
                                scratch_path(spark, "ingest"))
    return result.accepted


def csv_feed_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Raw delivery files that fail parsing, with first bad line and reason."""
    result = ingest.ingest_feed(spark, tables.feed_lines(spark, folder),
                                scratch_path(spark, "ingest"))
    return result.quarantine


def transaction_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each transaction as later files re-sent it, from the stored table."""
    return version_store.load_files(spark, tables.card_txn(spark, folder), scratch_path(spark, "versions"))


def fraud_review_cases(spark: SparkSession, folder: str) -> DataFrame:
    """Cases that gather each customer's fraud signals, stored beside their alerts."""
    feed, target = tables.card_txn(spark, folder), scratch_path(spark, "review")
    flagged = cut_lineage(clean_rows(feed, flag=True))
    # Cases read their alerts twice; the signals are searched for once.
    found = cut_lineage(alerts.review_alerts(flagged, segments_for(feed)))
    sinks.write_table(alerts.in_cases(found), target, "review_alerts")
    sinks.write_table(alerts.review_cases(sinks.read_stored(spark, target, "review_alerts")), target, "review_cases")
    return sinks.read_stored(spark, target, "review_cases")


def stored_star_repair(spark: SparkSession, folder: str) -> DataFrame:
    """The stored fact table after a repair of its keys and flags."""
    return repair.repair_star(spark, _store(spark, folder, "fact", "dim_customer", "dim_merchant"))


def nightly_history_load(spark: SparkSession, folder: str) -> DataFrame:
    """Raw delivery files merged into the stored star; the stored report of spikes among them."""
    return nightly.load_night(spark, tables.feed_lines(spark, folder),
                              _store(spark, folder, "fact", "dim_customer", "dim_merchant"),
                              scratch_path(spark, "nightly"))
