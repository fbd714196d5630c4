"""Jobs that write tables: results, idempotence, restart and failure paths."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, duck, rows
from spendscope import schema as S
from spendscope.plans import history_jobs, jobs, repair
from spendscope.sources import sinks, tables
from spendscope.sqltext import sql_text

JOB_SQL = {
    "daily_run": ("spend_spikes", True),
    "daily_run_restart": ("spend_spikes", True),
    "validated_star_load": ("fact_transaction", False),
    "clean_and_model_star": ("clean_and_model_star", False),
    "star_parquet_roundtrip": ("star_rejoined", False),
    "star_jdbc_roundtrip": ("star_rejoined", False),
    "daily_backfill": ("daily_backfill", False),
    "fact_history_upsert": ("fact_history_upsert", False),
    "fact_history_append_new_ids": ("fact_history_append_new_ids", False),
    "merchant_dim_merge": ("merchant_dim_merge", False),
    "customer_dim_merge": ("customer_dim_merge", False),
    "transaction_version_history": ("transaction_version_history", False),
    "fraud_review_cases": ("fraud_review_cases", False),
    "stored_star_repair": ("stored_star_repair", False),
}


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_nightly_load_matches_equivalent_sql(spark, data_dir, scale):
    folder = str(data_dir / scale)
    found = rows(jobs.nightly_history_load(spark, folder))
    assert found
    assert_same_rows(found, duck(folder, sql_text("nightly_history_load", accepted="csv_feed_ingest")))


def _feed(spark, data):
    return spark.createDataFrame(data, S.CARD_TXN)


def _row(line, txn, cust, ts, amount, mtype="nacional", status="aprobada", file="txn_20260601_a.csv"):
    # Made-up feed rows for the test.
    return (file, line, txn, cust, ts, None if amount is None else Decimal(amount), mtype, status)


T0 = dt.datetime(2026, 6, 1, 8, 0, 0)


def test_history_merges_are_idempotent(spark, data_dir, scratch):
    folder = str(data_dir / "sf0.001")
    feed = tables.card_txn(spark, folder)
    history_jobs.seed_store(scratch, tables.prior_fact(spark, folder),
                            tables.prior_customer_dim(spark, folder),
                            tables.prior_merchant_dim(spark, folder))
    first = rows(history_jobs.upsert_fact_history(spark, feed, scratch))
    second = rows(history_jobs.upsert_fact_history(spark, feed, scratch))
    assert_same_rows(second, first)
    appended = rows(history_jobs.append_fact_history(spark, feed, scratch))
    assert_same_rows(appended, first)
    dims = rows(history_jobs.merge_merchant_dim(spark, feed, scratch))
    assert_same_rows(rows(history_jobs.merge_merchant_dim(spark, feed, scratch)), dims)


def test_stopped_merge_leaves_the_history_and_can_run_again(spark, scratch):
    # Made-up history of one row; the stopped merge fails while its rows are written.
    fact = spark.createDataFrame([("T1", "A", 1, T0, None, "aprobada", False)], S.FACT)
    types = spark.createDataFrame([("nacional", 1)], S.DIM_MERCHANT)
    history_jobs.seed_store(scratch, fact=fact, dim_merchant=types)
    broken = fact.withColumn("status", F.raise_error(F.lit("stopped")).cast("string"))
    with pytest.raises(Exception, match="stopped"):
        sinks.write_version(broken, scratch, "fact_transaction")
    assert [r[0] for r in rows(history_jobs.read_history(spark, scratch, "fact_transaction"))] == ["T1"]
    feed = _feed(spark, [_row(2, "T2", "A", T0, "10.00")])
    merged = rows(history_jobs.upsert_fact_history(spark, feed, scratch))
    assert sorted(r[0] for r in merged) == ["T1", "T2"]


def _stored_star(spark, store, facts):
    """A store with the given fact rows, two customers (one stored twice) and one merchant type."""
    history_jobs.seed_store(store, spark.createDataFrame(facts, S.FACT),
                            spark.createDataFrame([("A",), ("A",), ("B",)], S.DIM_CUSTOMER),
                            spark.createDataFrame([("internacional", 1)], S.DIM_MERCHANT))


def test_repair_sets_rows_aside_and_is_idempotent(spark, scratch):
    # Made-up stored rows: a repeat that differs only in its flag, a conflict, two unknown merchants.
    usd = Decimal("1500.00")
    _stored_star(spark, scratch, [
        ("T1", "A", 1, T0, usd, "aprobada", True), ("T1", "A", 1, T0, usd, "aprobada", False),
        ("T2", "A", 1, T0, usd, "aprobada", False), ("T2", "A", 9, T0, usd, "aprobada", False),
        ("T3", "A", 9, T0, usd, "aprobada", False), ("T4", "C", 1, None, usd + 1, None, False)])
    repaired = [("T1", "A", 1, T0, usd, "aprobada", False), ("T4", "C", 1, None, usd + 1, None, True)]
    assert_same_rows(rows(repair.repair_star(spark, scratch)), repaired)
    aside = history_jobs.read_history(spark, scratch, repair.SET_ASIDE).select("txn_id", "merchant_id", "reason")
    assert sorted(rows(aside)) == [("T2", 1, "conflicting rows"), ("T2", 9, "conflicting rows, unknown merchant"),
                                   ("T3", 9, "unknown merchant")]
    assert sorted(rows(history_jobs.read_history(spark, scratch, "dim_customer"))) == [("A",), ("B",), ("C",)]
    assert_same_rows(rows(repair.repair_star(spark, scratch)), repaired)
