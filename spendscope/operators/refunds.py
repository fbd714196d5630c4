"""Match refunds to the charges that they return.

A refund returns the latest charge of the same customer and amount that no earlier
refund returned. Charges thus wait in a stack: a charge goes on top, a refund takes
the top off. The height of the stack is a running sum, so no row-by-row code is
needed: a refund's charge is the row before it among those at the same height.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendscope.operators.cleaning import approved
from spendscope.operators.joins import small_side
from spendscope.operators.previous import HOURLY, Segments, with_previous

_KEY = ("customer_id", "usd")
# At equal times charges come first: "charge" sorts before "refund".
_ORDER = ("txn_ts", "kind", "txn_id")


def _heights(rows: DataFrame, segments: Segments) -> DataFrame:
    """``rows`` with ``height``: the place that a charge takes or a refund frees; 0 if there is no charge."""
    step = F.when(F.col("kind") == "charge", 1).otherwise(-1)
    cut = segments.of("txn_ts", "txn_id") if segments.seconds else F.lit(0)
    part = Window.partitionBy(*_KEY, "segment").orderBy(*_ORDER)
    rows = rows.withColumn("segment", cut).withColumn("sum", F.sum(step).over(part))
    low: Column = F.lit(0)
    if segments.seconds:
        ends = rows.groupBy(*_KEY, "segment").agg(F.sum(step).alias("all"), F.min("sum").alias("low"))
        earlier = Window.partitionBy(*_KEY).orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
        starts = (ends.withColumn("start", F.coalesce(F.sum("all").over(earlier), F.lit(0)))
                  .withColumn("start_low", F.coalesce(F.min(F.col("start") + F.col("low")).over(earlier), F.lit(0)))
                  .drop("all", "low"))
        rows = rows.join(starts, [*_KEY, "segment"]).withColumn("sum", F.col("sum") + F.col("start"))
        low = F.col("start_low")
    # Refunds without a charge push the sum below zero; the stack is empty there.
    lowest = F.min("sum").over(part.rowsBetween(Window.unboundedPreceding, -1))
    floor = F.least(F.lit(0), low, F.coalesce(lowest, F.lit(0)))
    freed = (F.col("kind") == "refund").cast("int")
    return rows.withColumn("height", F.col("sum") + freed - floor)


def refund_matching(history: DataFrame, segments: Segments = HOURLY) -> DataFrame:
    """Each approved refund with the charge it returns, or nulls.

    Partial refunds stay unmatched. Adding later transactions changes no match.
    """
    rows = (approved(history).where(F.col("txn_ts").isNotNull() & (F.col("amount_usd") != 0))
            .select("txn_id", "customer_id", "txn_ts", "amount_usd", F.abs("amount_usd").alias("usd"),
                    F.when(F.col("amount_usd") < 0, "refund").otherwise("charge").alias("kind")))
    # Only charges of an amount that was refunded at all can match.
    refunded = small_side(rows.where("kind = 'refund'").select(*_KEY).distinct())
    placed = _heights(rows.join(refunded, [*_KEY], "left_semi"), segments).select(
        "txn_id", "txn_ts", "amount_usd", *_KEY, "kind", "height")
    pairs = with_previous(placed, key=(*_KEY, "height"), tie=("kind", "txn_id"), carry=("txn_id", "txn_ts"),
                          prefix="charge_", segments=segments)
    matched = F.col("height") > 0
    return pairs.where("kind = 'refund'").select(
        "txn_id", "customer_id", "txn_ts", "amount_usd", F.when(matched, F.col("charge_txn_id")).alias("charge_txn_id"),
        F.when(matched, F.col("charge_txn_ts")).alias("charge_ts"))
