"""Cleaning rules and spike report on hand-made rows that cover every edge case."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from helpers import rows
from spendscope import schema as S
from spendscope.operators import spikes
from spendscope.operators.cleaning import clean_rows

# Made-up transactions for the test, one delivery file, in file order:
# (txn_id, customer_id, time, amount, merchant_type, status).
EDGE_ROWS = [
    ("E-01", "A", "08:00", "10.00", "nacional", "aprobada"),
    ("E-01", "Z", "07:00", "99.00", "virtual", "aprobada"),
    ("E-02", "A", "08:10", "900.00", "nacional", "rechazada"),
    ("E-03", "A", "08:20", "50.00", "internacional", "aprobada"),
    ("E-04", "A", "08:30", "249.99", "nacional", "aprobada"),
    ("E-05", "B", "09:00", "0.00", "nacional", "aprobada"),
    ("E-06", "B", "09:10", "0.00", "nacional", "aprobada"),
    ("E-07", "B", "09:20", "8.00", "nacional", "aprobada"),
    ("E-08", "B", "09:30", "41.00", "nacional", "aprobada"),
    ("E-09", "C", "10:00", None, "nacional", "rechazada"),
    ("E-10", "C", "10:10", None, "internacional", "pendiente"),
    ("E-11", "C", "10:20", None, "nacional", "Rechazada"),
    ("E-12", "D", "11:00", "1500.00", "internacional", "aprobada"),
    ("E-13", "D", "11:10", "1500.01", "internacional", "rechazada"),
    ("E-14", "F", "12:00", "10.00", "nacional", "aprobada"),
    ("E-15", "F", "12:10", None, "nacional", "aprobada"),
    ("E-16", "F", "12:20", "100.00", "nacional", "aprobada"),
    ("E-17", "G", "13:10", "0.35", "nacional", "aprobada"),
    ("E-18", "G", "13:00", "0.07", "nacional", "aprobada"),
    ("E-19", "H", "14:00", "-10.00", None, "aprobada"),
    ("E-20", "H", "14:10", "-20.00", "nacional", "aprobada"),
    ("E-21", "J", "15:00", "10.00", "nacional", "aprobada"),
    ("E-22", "J", "15:00", "60.00", "nacional", "aprobada"),
]


@pytest.fixture(scope="module")
def edge_feed(spark):
    data = []
    for line, (txn, cust, hhmm, amount, mtype, status) in enumerate(EDGE_ROWS, start=2):
        h, m = map(int, hhmm.split(":"))
        data.append(("edge.csv", line, txn, cust, dt.datetime(2026, 1, 5, h, m),
                     None if amount is None else Decimal(amount), mtype, status))
    return spark.createDataFrame(data, S.CARD_TXN)


def test_clean_rows_keep_first_copy_and_impute_exact_rejected(edge_feed):
    clean = {r["txn_id"]: r for r in clean_rows(edge_feed, flag=True).collect()}
    assert len(clean) == 22
    assert clean["E-01"]["customer_id"] == "A"
    assert clean["E-09"]["amount_usd"] == Decimal("0.00")
    assert clean["E-10"]["amount_usd"] is None
    assert clean["E-11"]["amount_usd"] is None
    assert clean["E-15"]["amount_usd"] is None
    assert [t for t, r in clean.items() if r["is_unusual_amount"]] == ["E-13"]
    assert clean["E-10"]["is_unusual_amount"] is False


def test_spike_report_rows_and_order(edge_feed):
    got = [(r[0], r[3], r[4], r[5]) for r in spikes.spend_spikes(clean_rows(edge_feed)).collect()]
    d = Decimal
    assert got == [
        ("E-03", d("10.00"), d("50.00"), d("5.00")),
        ("E-06", d("0.00"), d("0.00"), None),
        ("E-07", d("0.00"), d("8.00"), None),
        ("E-08", d("8.00"), d("41.00"), d("5.13")),
        ("E-17", d("0.07"), d("0.35"), d("5.00")),
        ("E-20", d("-10.00"), d("-20.00"), d("2.00")),
        ("E-22", d("10.00"), d("60.00"), d("6.00")),
    ]


def test_report_missing_mode_adds_only_missing_amount_after_known(edge_feed):
    default = {r[0] for r in spikes.spend_spikes(clean_rows(edge_feed)).collect()}
    report = {r[0] for r in spikes.spend_spikes(clean_rows(edge_feed),
                                                missing_amount="report").collect()}
    assert report - default == {"E-15"}


def test_predecessors_name_the_compared_row(edge_feed):
    preds = {r["txn_id"]: r["prev_txn_id"]
             for r in spikes.spike_predecessors(clean_rows(edge_feed)).collect()}
    assert preds["E-03"] == "E-01"
    assert preds["E-17"] == "E-18"
    assert preds["E-22"] == "E-21"
