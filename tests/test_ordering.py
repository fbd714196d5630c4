"""Order-dependent operators against brute-force versions on random rows."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from helpers import assert_same_rows, rows
from spendscope.operators import spikes
from spendscope.operators.cleaning import clean_rows
from spendscope.operators.ordering import keep_first, number_rows
from spendscope.operators.previous import WHOLE_KEYS, Segments, segments_for, with_previous
from spendscope.sources import tables


def _random_rows(seed: int, n: int = 3000):
    rnd = random.Random(seed)
    base = dt.datetime(2026, 6, 1)
    out = []
    for i in range(n):
        # One hot customer holds about a third of the rows.
        cust = "HOT" if rnd.random() < 0.33 else f"C{rnd.randrange(50)}"
        ts = None if rnd.random() < 0.03 else base + dt.timedelta(
            seconds=rnd.randrange(0, 5 * 86400, 30))
        amount = None if rnd.random() < 0.05 else Decimal(rnd.randrange(-500, 50000)) / 100
        out.append((f"T{i:06d}", cust, ts, amount))
    return out


ROW = "txn_id string, customer_id string, txn_ts timestamp_ntz, amount_usd decimal(18,2)"


def _assert_equals_plain_lag(df, segments):
    got = with_previous(df, carry=("amount_usd", "txn_id"), segments=segments)
    w = Window.partitionBy("customer_id").orderBy(F.col("txn_ts").asc_nulls_last(), F.col("txn_id").asc_nulls_last())
    want = (df.withColumn("prev_amount_usd", F.lag("amount_usd").over(w))
              .withColumn("prev_txn_id", F.lag("txn_id").over(w)))
    assert_same_rows(rows(got.select(want.columns)), rows(want))


@pytest.mark.parametrize("segments", [WHOLE_KEYS, Segments(600, 0), Segments(86_400, 5)])
def test_with_previous_equals_plain_lag(spark, segments):
    _assert_equals_plain_lag(spark.createDataFrame(_random_rows(7), ROW).repartition(7), segments)


def test_hot_customer_full_of_missing_times_is_cut_by_id(spark):
    data = [(f"T{i:05d}", "HOT" if i % 3 else f"C{i % 7}", None, Decimal(i)) for i in range(2000)]
    data += [(None, "HOT", None, Decimal(1)), *_random_rows(8, 500)]
    df = spark.createDataFrame(data, ROW).repartition(5)
    segments = segments_for(df, target_rows=100)
    largest = df.groupBy("customer_id", segments.of("txn_ts", "txn_id")).count().agg(F.max("count")).first()[0]
    assert largest <= 100 and segments.seconds > 1
    _assert_equals_plain_lag(df, segments)


def test_number_rows_is_gap_free_and_independent_of_partitioning(spark):
    data = [(f"f{rnd:02d}.csv", line, f"T{rnd}-{line}")
            for rnd in range(12) for line in range(2, 2 + (400 if rnd == 3 else 40))]
    df = spark.createDataFrame(data, "source_file string, source_line long, txn_id string")
    expected = sorted(data)
    for parts in (None, 1, 5, 13):
        shuffled = df.repartition(parts or 7)
        got = sorted(rows(number_rows(shuffled, ["source_file", "source_line"],
                                      name="rank", partitions=parts)), key=lambda r: r[3])
        assert [r[3] for r in got] == list(range(1, len(data) + 1))
        assert [r[:3] for r in got] == expected


def test_keep_first_picks_file_order_and_is_idempotent(spark):
    data = [("b.csv", 2, "T1", "later file"), ("a.csv", 9, "T1", "first"),
            ("a.csv", 3, "T2", "first"), ("a.csv", 4, "T2", "copy"),
            ("a.csv", 5, "T3", "only")]
    df = spark.createDataFrame(data * 2, "source_file string, source_line long, "
                                         "txn_id string, note string").repartition(3)
    once = keep_first(df)
    assert sorted(rows(once)) == [("a.csv", 3, "T2", "first"), ("a.csv", 5, "T3", "only"),
                                  ("a.csv", 9, "T1", "first")]
    assert sorted(rows(keep_first(once))) == sorted(rows(once))


def test_spike_report_does_not_depend_on_segments(spark, data_dir):
    clean = clean_rows(tables.card_txn(spark, str(data_dir / "odd"))).cache()
    cuts = [Segments(60, 3), Segments(3600, 8), segments_for(clean, target_rows=200), segments_for(clean)]
    reports = [rows(spikes.spend_spikes(clean, segments=cut)) for cut in cuts]
    assert all(r == reports[0] for r in reports[1:])
    assert cuts[-1] == WHOLE_KEYS


def test_keep_first_with_a_hot_id_holding_a_third_of_rows(spark):
    rnd = random.Random(11)
    data = []
    for i in range(3000):
        hot = i % 3 == 0
        data.append((f"f{rnd.randrange(9)}.csv", rnd.randrange(2, 10_000),
                     "HOT" if hot else f"T{i}", i))
    # Distinct positions, so the first copy is well defined.
    data = list({(f, line): (f, line, t, v) for f, line, t, v in data}.values())
    df = spark.createDataFrame(data, "source_file string, source_line long, txn_id string, "
                                     "v long").repartition(9)
    want = {}
    for f, line, t, v in sorted(data):
        want.setdefault(t, (f, line, t, v))
    assert sorted(rows(keep_first(df))) == sorted(want.values())
