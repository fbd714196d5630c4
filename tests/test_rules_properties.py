"""Spike test and factor rounding against exact Python decimals on random amounts."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from spendscope.functions import rules

cents = st.integers(min_value=-10**9, max_value=10**9).map(lambda c: Decimal(c).scaleb(-2))


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(cents, cents), min_size=200, max_size=200))
def test_spike_test_and_factor_are_exact(spark, pairs):
    pairs += [(Decimal("0.35"), Decimal("0.07")), (Decimal("41.00"), Decimal("8.00")),
              (Decimal("0.00"), Decimal("0.00")), (Decimal("-20.00"), Decimal("-10.00")),
              (Decimal("249.99"), Decimal("50.00")), (Decimal("-0.05"), Decimal("0.02"))]
    df = spark.createDataFrame(pairs, "amount decimal(18,2), prev decimal(18,2)")
    got = df.select("amount", "prev", rules.is_spike("amount", "prev").alias("spike"),
                    rules.increase_factor("amount", "prev").alias("factor")).collect()
    for amount, prev, spike, factor in got:
        assert spike == (amount >= 5 * prev)
        if prev == 0:
            assert factor is None
        else:
            assert factor == (amount / prev).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
