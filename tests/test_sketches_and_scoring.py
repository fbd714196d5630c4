"""Approximate summaries within their error bounds; scores against a brute force."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F
from spendscope import schema as S
from spendscope.operators import scoring, sketches, spikes
from spendscope.operators.cleaning import clean_rows
from spendscope.sources import tables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def clean(spark, data_dir, request):
    return clean_rows(tables.card_txn(spark, str(data_dir / request.param))).cache()


def test_distinct_customers_within_five_percent(clean):
    approx = {r[0]: r[1] for r in sketches.approx_distinct_customers_by_day(clean).collect()}
    exact = {r[0]: r[1] for r in clean.where(F.col("txn_ts").isNotNull())
             .groupBy(F.to_date("txn_ts")).agg(F.count_distinct("customer_id")).collect()}
    assert approx.keys() == exact.keys()
    for day, n in exact.items():
        assert abs(approx[day] - n) <= 0.05 * n


def test_quantiles_within_one_percent_of_rank(clean):
    got = {r[0]: r for r in sketches.approx_amount_quantiles(clean).collect()}
    assert set(got) == set(S.MERCHANT_TYPES)
    for mtype in S.MERCHANT_TYPES:
        amounts = sorted(r[0] for r in clean.where(
            (F.col("status") == S.APPROVED) & (F.col("merchant_type") == mtype)
            & F.col("amount_usd").isNotNull()).select("amount_usd").collect())
        n = len(amounts)
        for q, value in zip((0.5, 0.95, 0.99), got[mtype][1:]):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, a in enumerate(amounts) if a == value]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_top_spike_customers_bounds(clean):
    exact = {r[0]: r[1] for r in spikes.spend_spikes(clean, ordered=False)
             .groupBy("customer_id").count().collect()}
    total = sum(exact.values())
    got = {r[0]: r[1] for r in sketches.top_spike_customers(clean).collect()}
    assert len(got) <= 100
    for cust, est in got.items():
        assert exact[cust] <= est <= exact[cust] + 0.005 * total
    for cust, n in exact.items():
        if n > 0.01 * total:
            assert cust in got


def test_scores_match_brute_force(spark):
    # Made-up history and new transactions for the test.
    t = dt.datetime(2026, 5, 1)
    hist = [("H1", "A", t, Decimal("10.00"), "aprobada"), ("H2", "A", t, Decimal("12.00"), "aprobada"),
            ("H3", "A", t, Decimal("11.00"), "aprobada"), ("H4", "B", t, Decimal("500.00"), "aprobada"),
            ("H5", "B", t, None, "aprobada"), ("H6", "A", t, Decimal("900.00"), "rechazada"),
            ("H7", "C", t, Decimal("-5.00"), "aprobada")]
    new = [("N1", "A", t, Decimal("11.00"), "aprobada"), ("N2", "A", t, Decimal("400.00"), "aprobada"),
           ("N3", "B", t, Decimal("480.00"), "aprobada"), ("N4", "Z", t, Decimal("20.00"), "aprobada"),
           ("N5", "A", t, Decimal("5.00"), "pendiente")]
    schema = "txn_id string, customer_id string, txn_ts timestamp_ntz, amount_usd decimal(18,2), status string"
    got = {r["txn_id"]: r for r in scoring.spend_anomaly_scores(
        spark.createDataFrame(hist, schema), spark.createDataFrame(new, schema)).collect()}
    assert set(got) == {"N1", "N2", "N3", "N4"}

    def y(a):
        return math.copysign(math.log1p(abs(a)), a)
    h = pd.DataFrame(hist, columns=["txn_id", "customer_id", "ts", "amount", "status"])
    h = h[(h.status == "aprobada") & h.amount.notna()].assign(y=lambda d: d.amount.map(float).map(y))
    g_mean, g_var, k = h.y.mean(), h.y.var(ddof=1), 5.0
    for txn, cust, _, amount, _ in new[:4]:
        ys = h[h.customer_id == cust].y
        n = len(ys)
        mean = (n * (ys.mean() if n else 0.0) + k * g_mean) / (n + k)
        ss = ((ys - ys.mean()) ** 2).sum() if n else 0.0
        sd = math.sqrt((ss + k * g_var) / (max(n - 1, 0) + k))
        z = (y(float(amount)) - mean) / sd
        assert got[txn]["history_rows"] == n
        assert got[txn]["anomaly_score"] == pytest.approx(z, rel=1e-9, abs=1e-9)
        assert got[txn]["is_unusual_for_customer"] == (abs(z) >= 3.0)
