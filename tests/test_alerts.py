"""Fraud signals, cases, versions, refunds and features on rows made up for these tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import numpy as np
import pytest

from helpers import assert_same_rows, rows
from spendscope import schema as S
from spendscope.operators import alerts, audits, refunds, segmentation, versions
from spendscope.operators.previous import WHOLE_KEYS, Segments
from spendscope.plans import version_store
from spendscope.plans.reports import refund_matching

T0 = dt.datetime(2026, 6, 1, 23, 30)
MINUTE, HOUR, DAY = dt.timedelta(minutes=1), dt.timedelta(hours=1), dt.timedelta(days=1)
CUTS = [WHOLE_KEYS, Segments(600, 4)]


def _feed(spark, data):
    """Rows of (txn_id, customer, time, amount, status, merchant type), in one file."""
    full = [("f.csv", line, txn, customer, ts, None if usd is None else Decimal(usd), kind, status)
            for line, (txn, customer, ts, usd, status, kind) in enumerate(data, 2)]
    return spark.createDataFrame(full, S.CARD_TXN).repartition(3)


def _bought(txn, ts, usd="10.00", status="aprobada", customer="A", kind="nacional"):
    return txn, customer, ts, usd, status, kind


@pytest.mark.parametrize("cut", CUTS)
def test_double_charges(spark, cut):
    feed = _feed(spark, [_bought("T1", T0), _bought("T2", T0 + 10 * MINUTE), _bought("T3", T0 + 20 * MINUTE),
                         _bought("T4", T0 + 31 * MINUTE), _bought("T5", T0, "11.00"), _bought("T6", T0, kind=None),
                         _bought("T7", T0, kind=None), _bought("T8", None), _bought("T9", T0, status="rechazada")])
    found = alerts.suspected_double_charges(feed, segments=cut).select("txn_id", "earlier_txn_id", "seconds_apart")
    assert sorted(rows(found)) == [("T2", "T1", 600), ("T3", "T2", 600), ("T7", "T6", 0)]


@pytest.mark.parametrize("cut", CUTS)
def test_approvals_after_rejections(spark, cut):
    def tries(start, *minutes, customer="A"):
        return [_bought(f"{customer}{start:%H%M}-{i}", start + m * MINUTE, status=s, customer=customer)
                for i, (m, s) in enumerate(minutes)]

    no, yes = "rechazada", "aprobada"
    feed = _feed(spark, [
        # Four attempts, one of them too early; a second approval follows.
        *tries(T0, (0, no), (1, no), (40, no), (61, no), (61, yes), (62, yes)),
        *tries(T0, (0, no), (1, no), (2, "pendiente"), (3, no), (4, yes), customer="B"),
        *tries(T0, (0, no), (1, no), (2, None), (3, no), (4, no), (5, no), (5, yes), customer="C")])
    found = alerts.approvals_after_rejections(feed, segments=cut).drop("amount_usd", "txn_ts")
    assert sorted(rows(found)) == [("A2330-4", "A", 3, T0 + MINUTE), ("C2330-6", "C", 3, T0 + 3 * MINUTE)]


def test_cases_end_after_a_quiet_day(spark):
    times = [T0, T0 + DAY, T0 + 2 * DAY, T0 + 3 * DAY + MINUTE, None, None]
    found = spark.createDataFrame([(f"T{i}", "A", ts, Decimal(i), i == 0, False, True, False)
                                   for i, ts in enumerate(times)],
                                  "txn_id string, customer_id string, txn_ts timestamp_ntz, amount_usd decimal(18,2), "
                                  + ", ".join(f"{s} boolean" for s in alerts.SIGNALS))
    cases = alerts.review_cases(alerts.in_cases(found))
    assert sorted(rows(cases), key=str) == sorted([
        ("A", T0, T0 + 2 * DAY, 3, 1, 0, 3, 0, Decimal(3)),
        ("A", times[3], times[3], 1, 0, 0, 1, 0, Decimal(3)),
        ("A", None, None, 2, 0, 0, 2, 0, Decimal(9))], key=str)


def test_totals_of_an_empty_feed_have_one_row(spark):
    empty = _feed(spark, [])
    assert rows(audits.daily_spend_totals(empty, empty)) == [("total", None, None, 0, 0, 0, 0, 0)]


def _versions(feed: list[tuple]) -> list[tuple]:
    """Version numbers and copies per id, row by row."""
    out, last = {}, {}
    for file, line, txn, *values in sorted(feed, key=lambda r: r[:2]):
        number, seen = last.get(txn, (0, None))
        if values != seen:
            if number:
                out[txn, number][1:3] = file, line
            number += 1
            out[txn, number] = [(file, line), None, None, 0]
        out[txn, number][3] += 1
        last[txn] = number, values
    return [(txn, number, *start, *rest) for (txn, number), (start, *rest) in out.items()]


def test_versions_grow_with_each_delivery(spark, scratch):
    rnd = random.Random(1)
    feed = [(f"f{file}", line, f"T{rnd.randrange(12)}", "A", None, None, rnd.choice([None, "x"]), rnd.choice("ab"))
            for file in range(6) for line in range(2, 22)]
    place = ("txn_id", "version_no", "from_file", "from_line", "to_file", "to_line", "copies")
    for last in (1, 1, 4, 5):
        delivered = [r for r in feed if r[0] <= f"f{last}"]
        stored = version_store.load_files(spark, spark.createDataFrame(delivered, S.CARD_TXN), scratch)
        assert_same_rows(rows(stored.select(*place)), _versions(delivered))
    latest = {r[2]: r[3:] for r in feed if r[0] <= "f2"}
    then = versions.as_of_file(stored, "f2").select("txn_id", *versions.VALUES)
    assert {r[0]: r[1:] for r in rows(then)} == latest


def _returned(history: list[tuple]) -> dict:
    """Refunds with their charges, from one stack per customer and amount."""
    stacks, out = defaultdict(list), {}
    for txn, customer, ts, usd in sorted(history, key=lambda r: (r[2], r[3] < 0, r[0])):
        stack = stacks[customer, abs(usd)]
        if usd > 0:
            stack.append(txn)
        elif usd < 0:
            out[txn] = stack.pop() if stack else None
    return out


@pytest.mark.parametrize("cut", CUTS)
def test_refunds_take_the_latest_open_charge(spark, cut):
    rnd = random.Random(2)
    history = [(f"T{i:04}", rnd.choice("AAB"), T0 + rnd.randrange(400) * MINUTE, Decimal(rnd.choice([-2, -1, 0, 1, 2])))
               for i in range(1500)]
    feed = _feed(spark, [_bought(txn, ts, usd, customer=customer) for txn, customer, ts, usd in history])
    found = refunds.refund_matching(feed, cut)
    assert {r.txn_id: r.charge_txn_id for r in found.collect()} == _returned(history)


def test_refunds_of_the_stored_history(spark, data_dir):
    found = refund_matching(spark, str(data_dir / "sf0.01")).where("charge_txn_id is not null").collect()
    assert all(r.charge_ts <= r.txn_ts and r.amount_usd < 0 for r in found)
    assert len({r.charge_txn_id for r in found}) == len(found)


def test_customers_lie_nearest_to_their_own_segment(spark):
    rnd = random.Random(3)
    feed = [_bought(f"T{c}-{i}", T0, f"{2 ** (c % 9) * rnd.uniform(1, 2):.2f}", customer=f"C{c}")
            for c in range(300) for i in range(1 + c % 7)]
    found = segmentation.customer_segments(_feed(spark, feed)).toPandas()
    assert set(found.segment) == set(range(1, 9)) and len(found) == 300
    points = np.log(found[["txns", "avg_usd", "max_usd"]].astype(float).to_numpy())
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    means = np.array([points[found.segment == s].mean(axis=0) for s in range(1, 9)])
    nearest = np.linalg.norm(points[:, None] - means, axis=2).argmin(axis=1) + 1
    assert (nearest != found.segment).mean() <= 0.01
    assert found.groupby("segment").avg_usd.mean().is_monotonic_increasing


def test_segments_read_the_history_once(spark, monkeypatch):
    scaled, scale = [], segmentation._as_points
    monkeypatch.setattr(segmentation, "_as_points", lambda customers: scaled.append(customers) or scale(customers))
    segmentation.customer_segments(_feed(spark, [_bought("T1", T0), _bought("T2", T0, "99.00", customer="B")]))
    assert scaled[0].inputFiles()  # stored measures, and not a plan over the feed


def test_few_customers_have_few_segments(spark):
    same = [_bought("T1", T0), _bought("T2", T0, customer="B"), _bought("T3", T0, "99.00", customer="C")]
    found = rows(segmentation.customer_segments(_feed(spark, same)).select("customer_id", "segment"))
    assert sorted(found) == [("A", 1), ("B", 1), ("C", 2)]
    assert rows(segmentation.customer_segments(_feed(spark, same[:2])).select("segment")) == [(1,), (1,)]
    assert rows(segmentation.customer_segments(_feed(spark, []))) == []


def test_attempts_of_a_busy_customer_are_cut_by_day(spark):
    feed = _feed(spark, [_bought(f"T{i}", T0 + i * DAY) for i in range(5)])
    cells = alerts._in_cells(feed, 3600, WHOLE_KEYS).where("own")
    assert cells.select("cell").distinct().count() == 5
