"""Streaming first copies, daily counts and spikes on files that arrive over time."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, rows
from spendscope import schema as S
from spendscope.operators import spikes
from spendscope.operators.cleaning import clean_rows
from spendscope.operators.ordering import keep_first
from spendscope.operators.previous import with_previous
from spendscope.streaming import feed_stream

T = dt.datetime(2026, 6, 1, 9, 0)

# Made-up delivery files for the test, in arrival order. Day 2 re-sends T1
# with other values and delivers a late row (T5) that lands between T2 and
# T3, so T3, reported after day 1, is no longer a spike after day 2.
DAYS = {
    "txn_20260601_a.csv": [
        ("T1", "A", T, "10.00", "aprobada"),
        ("T2", "A", T + dt.timedelta(hours=1), "20.00", "aprobada"),
        ("T3", "A", T + dt.timedelta(hours=3), "100.00", "aprobada"),
        ("T1", "A", T - dt.timedelta(minutes=5), "11.00", "aprobada"),
        ("T4", "B", T, None, "rechazada"),
    ],
    "txn_20260602_a.csv": [
        ("T1", "A", T, "99.00", "pendiente"),
        ("T5", "A", T + dt.timedelta(hours=2), "100.00", "aprobada"),
        ("T6", "B", T + dt.timedelta(days=1), "1600.00", "aprobada"),
    ],
}


def _write_day(spark, name, data, live, stamp):
    frame = spark.createDataFrame(
        [(name, i + 2, t, c, ts, Decimal(a) if a else None,
          "internacional", st) for i, (t, c, ts, a, st) in enumerate(data)], S.CARD_TXN)
    out = f"{live}-staging/{name}"
    frame.coalesce(1).write.parquet(out)
    part = next(p for p in os.listdir(out) if p.endswith(".parquet"))
    target = os.path.join(live, f"{stamp:04d}-{name}.parquet")
    os.makedirs(live, exist_ok=True)
    os.replace(os.path.join(out, part), target)
    os.utime(target, (1_700_000_000 + stamp, 1_700_000_000 + stamp))
    return frame


def test_stream_resumes_and_matches_batch(spark, tmp_path):
    live, ck = str(tmp_path / "live"), str(tmp_path / "ck")
    firsts, counts, work = str(tmp_path / "firsts"), str(tmp_path / "counts"), str(tmp_path / "w")

    def sinks(new_rows, batch_id):
        new_rows.persist()
        feed_stream.first_copy_sink(firsts)(new_rows, batch_id)
        feed_stream.daily_count_sink(counts)(new_rows, batch_id)
        feed_stream.spike_sink(work)(new_rows, batch_id)
        new_rows.unpersist()

    names = sorted(DAYS)
    day1 = _write_day(spark, names[0], DAYS[names[0]], live, 1)
    feed_stream.run_feed_stream(spark, live, ck, sinks)
    assert {r[0] for r in rows(feed_stream.read_spike_report(spark, work))} == {"T3"}

    day2 = _write_day(spark, names[1], DAYS[names[1]], live, 2)
    feed_stream.run_feed_stream(spark, live, ck, sinks)
    feed = day1.unionByName(day2)

    got_firsts = rows(feed_stream.read_first_copies(spark, firsts))
    assert_same_rows(got_firsts, rows(keep_first(feed)))
    assert len(got_firsts) == len({r[2] for r in got_firsts})

    want_spikes = rows(spikes.spend_spikes(clean_rows(feed)))
    assert rows(feed_stream.read_spike_report(spark, work)) == want_spikes
    assert [r[0] for r in want_spikes] == ["T5"]

    clean = clean_rows(feed, flag=True).where(F.col("txn_ts").isNotNull())
    want_counts = rows(clean.groupBy(F.to_date("txn_ts").alias("d")).agg(
        F.count(F.lit(1)), F.count_if("is_unusual_amount"),
        F.sum(F.when(F.col("status") == "aprobada", F.col("amount_usd"))).cast("decimal(28,2)")))
    assert_same_rows(rows(feed_stream.read_daily_counts(spark, counts)), want_counts)


def test_replayed_batch_after_a_failed_sink_emits_no_id_twice(spark, tmp_path):
    live, ck, firsts = str(tmp_path / "live"), str(tmp_path / "ck"), str(tmp_path / "firsts")
    names = sorted(DAYS)
    frames = [_write_day(spark, name, DAYS[name], live, i + 1) for i, name in enumerate(names)]
    failures = []

    def failing_once(new_rows, batch_id):
        feed_stream.first_copy_sink(firsts)(new_rows, batch_id)
        if not failures:
            failures.append(batch_id)
            raise RuntimeError("sink stopped after writing")  # a crash after the write

    with pytest.raises(Exception):
        feed_stream.run_feed_stream(spark, live, ck, failing_once)
    feed_stream.run_feed_stream(spark, live, ck, failing_once)
    got = rows(feed_stream.read_first_copies(spark, firsts))
    want = rows(keep_first(frames[0].unionByName(frames[1])))
    assert_same_rows(got, want)
    assert len(got) == len({r[2] for r in got})


def test_ids_seen_are_a_table_and_not_a_state_store(spark, tmp_path):
    live, ck = str(tmp_path / "live"), str(tmp_path / "ck")
    for i, name in enumerate(sorted(DAYS)):
        _write_day(spark, name, DAYS[name], live, i + 1)
    feed_stream.run_feed_stream(spark, live, ck, feed_stream.first_copy_sink(str(tmp_path / "firsts")))
    assert not os.path.exists(f"{ck}/state")
    seen = spark.read.parquet(f"{ck}/first_copies").select("txn_id", "batch_id")
    assert sorted(rows(seen)) == [("T1", 0), ("T2", 0), ("T3", 0), ("T4", 0), ("T5", 1), ("T6", 1)]


def test_a_late_row_recomputes_its_own_customer_only(spark, tmp_path, monkeypatch):
    def day(txn, customer, days, amount):
        return ("f", 2, txn, customer, T + dt.timedelta(days=days), Decimal(amount), "internacional", "aprobada")

    # Made-up rows: A's late row A2 follows A1; B only goes on after B3.
    first = [day("A1", "A", 0, "1.00"), day("A3", "A", 2, "9.00"),
             day("B1", "B", 0, "1.00"), day("B2", "B", 1, "6.00"), day("B3", "B", 2, "7.00")]
    second = [day("A2", "A", 1, "8.00"), day("B4", "B", 3, "70.00")]
    compared = []

    def recording(timeline, **options):
        compared.append(sorted(r[0] for r in timeline.select("txn_id").collect()))
        return with_previous(timeline, **options)

    monkeypatch.setattr(feed_stream, "with_previous", recording)
    sink = feed_stream.spike_sink(str(tmp_path / "w"))
    for batch_id, new in enumerate((first, second)):
        sink(spark.createDataFrame(new, S.CARD_TXN), batch_id)
    # B3 is there as the row before B4.
    assert compared[1] == ["A1", "A2", "A3", "B3", "B4"]
    assert [r[0] for r in rows(feed_stream.read_spike_report(spark, str(tmp_path / "w")))] == ["A2", "B2", "B4"]


def test_ids_seen_are_compared_alone_and_a_missing_id_counts_as_one(spark):
    # Made-up rows: T1 and the row without an id came in an earlier batch.
    def batch(*ids):
        return spark.createDataFrame([("f", i + 2, txn, "A", T, Decimal("1.00"), "internacional", "aprobada")
                                      for i, txn in enumerate(ids)], S.CARD_TXN)

    new = batch("T1", None, "T2", None, "T2", "T3")
    found = feed_stream.newly_seen(new, batch("T1", None))
    assert sorted(rows(found.select("txn_id", "source_line"))) == [("T2", 4), ("T3", 7)]
    # Before, each id seen was sorted as a row with all of the batch's columns.
    assert "Union" not in found._jdf.queryExecution().toString()
    kept = feed_stream.newly_seen(new, batch("T1")).select("txn_id", "source_line")
    assert sorted(rows(kept), key=str) == [("T2", 4), ("T3", 7), (None, 3)]
