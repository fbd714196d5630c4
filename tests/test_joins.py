"""Size-checked broadcast and segment sizing at their edges."""

from __future__ import annotations

from spendscope.operators.joins import small_side
from spendscope.operators.previous import WHOLE_KEYS, segments_for


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_small_side_broadcasts_only_within_its_bound(spark):
    big = spark.range(100_000).withColumnRenamed("id", "k")
    lookup = spark.range(50).withColumnRenamed("id", "k")
    small = big.join(small_side(lookup, max_rows=50), "k")
    assert "BroadcastHashJoin" in _plan(small)
    assert small.count() == 50
    # Above the bound the lookup table is returned as it is, unfetched.
    over = small_side(lookup, max_rows=49)
    assert over is lookup


def test_empty_input_needs_no_segments(spark):
    empty = spark.createDataFrame([], "customer_id string, txn_id string, txn_ts timestamp_ntz")
    assert segments_for(empty) == WHOLE_KEYS
