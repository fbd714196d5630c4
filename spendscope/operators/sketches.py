"""Approximate summaries with stated error bounds.

All three are single aggregations whose partial states are merged after the
shuffle, so their cost grows with the number of groups, not with the rows of
the largest group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendscope import schema as S
from spendscope.operators.previous import HOURLY, Segments
from spendscope.operators.spikes import spend_spikes


def approx_distinct_customers_by_day(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per transaction date.

    ``rsd`` is the relative standard deviation; 0.01 keeps estimates well
    within 5% of the exact count.
    """
    return (clean.where(F.col("txn_ts").isNotNull())
                 .groupBy(F.to_date("txn_ts").alias("txn_date"))
                 .agg(F.approx_count_distinct("customer_id", rsd).alias("approx_customers")))


def approx_amount_quantiles(clean: DataFrame, quantiles=(0.5, 0.95, 0.99),
                            accuracy: int = 10_000,
                            approved_value: str = S.APPROVED,
                            merchant_types=S.MERCHANT_TYPES) -> DataFrame:
    """Approximate quantiles of approved amounts per merchant type.

    ``percentile_approx`` with ``accuracy`` a has a rank error of at most n/a,
    so the default stays within 0.01% of the exact rank.
    """
    rows = clean.where((F.col("status") == approved_value)
                       & F.col("amount_usd").isNotNull()
                       & F.col("merchant_type").isin(*merchant_types))
    q = rows.groupBy("merchant_type").agg(
        F.percentile_approx("amount_usd", list(quantiles), accuracy).alias("_q"))
    names = [f"p{round(x * 100)}" for x in quantiles]
    return q.select("merchant_type",
                    *[F.col("_q")[i].cast(S.AMOUNT_TYPE).alias(n) for i, n in enumerate(names)])


def top_spike_customers(clean: DataFrame, n: int = 100, factor=S.SPIKE_FACTOR,
                        segments: Segments = HOURLY) -> DataFrame:
    """The ``n`` customers with the most spend spikes, with their spike counts.

    The per-customer count is a combining aggregation over the spike rows (a
    one-pass frequency summary whose counts are exact, so they meet any
    over-estimate bound); the top ``n`` is then taken per partition and merged.
    """
    spikes = spend_spikes(clean, factor, ordered=False, segments=segments)
    counts = spikes.groupBy("customer_id").agg(F.count(F.lit(1)).alias("est_count"))
    return counts.orderBy(F.col("est_count").desc(), F.col("customer_id").asc()).limit(n)


def customer_spend_profile(history: DataFrame, accuracy: int = 10_000,
                           approved_value: str = S.APPROVED) -> DataFrame:
    """Per customer with approved rows: count, total, approximate median, last time.

    ``median_amount`` comes from ``percentile_approx`` (rank error at most
    n/``accuracy`` among the customer's approved amounts); the other columns
    are exact. One combining aggregation, so a very active customer costs one
    partial summary per map task.
    """
    rows = history.where(F.col("status") == approved_value)
    return rows.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("approved_count"),
        F.sum("amount_usd").cast("decimal(28,2)").alias("approved_amount"),
        F.percentile_approx("amount_usd", 0.5, accuracy).cast(S.AMOUNT_TYPE)
         .alias("median_amount"),
        F.max("txn_ts").alias("last_approved_ts"))
