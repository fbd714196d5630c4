"""Fraud signals that single rows or plain spikes don't show, and review cases that gather all signals.

Rows are clean: one per transaction id. Customers with very many rows are cut into
time cells or pre-aggregated, so no task depends on the size of one customer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendscope import schema as S
from spendscope.functions.timefns import seconds_between, wall_seconds
from spendscope.operators import spikes
from spendscope.operators.cleaning import approved
from spendscope.operators.previous import HOURLY, Segments, with_previous

SAME_CHARGE = ("customer_id", "merchant_type", "amount_usd")

#: The signals of a review alert, in the order in which cases count them.
SIGNALS = ("unusual_amounts", "spikes", "double_charges", "after_rejections")


_DAY = 86_400


def _within(ts: Column, later: Column, minutes: int) -> Column:
    return later <= ts + F.expr(f"INTERVAL {int(minutes)} MINUTES")


def suspected_double_charges(clean: DataFrame, minutes: int = 10, segments: Segments = HOURLY) -> DataFrame:
    """Approved charges that repeat the one before them within ``minutes``, under another id.

    Charges are alike in customer, merchant type (null equals null) and amount. Each is
    compared with the charge just before it, so three in a row give two results.
    """
    charges = approved(clean).where(F.col("txn_ts").isNotNull() & (F.col("amount_usd") > 0))
    pairs = with_previous(charges.select("txn_id", "txn_ts", *SAME_CHARGE), key=SAME_CHARGE,
                          carry=("txn_id", "txn_ts"), segments=segments)
    return pairs.where(_within(F.col("prev_txn_ts"), F.col("txn_ts"), minutes)).select(
        "txn_id", F.col("prev_txn_id").alias("earlier_txn_id"), *SAME_CHARGE, "txn_ts",
        seconds_between(F.col("prev_txn_ts"), F.col("txn_ts")).alias("seconds_apart"))


def _in_cells(rows: DataFrame, reach: int, segments: Segments) -> DataFrame:
    """``rows`` by time ``cell``; a cell also gets, not its ``own``, the rows up to ``reach`` seconds before it.

    A cell is a day at most. Longer ones would save few copies and gather more rows of a busy customer.
    """
    width = max(min(segments.seconds or _DAY, _DAY), reach)
    second = wall_seconds(F.col("txn_ts"))
    cell = F.floor(second / width)
    return (rows.withColumn("cell", F.explode(F.sequence(cell, F.floor((second + reach) / width))))
            .withColumn("own", F.col("cell") == cell))


def approvals_after_rejections(clean: DataFrame, minutes: int = 60, attempts: int = 3,
                               segments: Segments = HOURLY) -> DataFrame:
    """Approved rows that directly follow ``attempts`` or more rejected ones of the last ``minutes``.

    A customer's rows are taken by time, then id. Any row that is not rejected ends the
    sequence of attempts. Rows without a time take no part.
    """
    rows = _in_cells(clean.where(F.col("txn_ts").isNotNull())
                     .select("txn_id", "customer_id", "txn_ts", "amount_usd", "status"), minutes * 60, segments)
    # From the latest row back: each rejected row belongs to the row that ended its sequence.
    back = (Window.partitionBy("customer_id", "cell").orderBy(F.desc("txn_ts"), F.desc("txn_id"))
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rejected = F.col("status").eqNullSafe(S.REJECTED)
    ends = F.when(~rejected, F.struct("txn_id", "txn_ts", "amount_usd", "status", "own"))
    tries = (rows.select("*", F.last(ends, ignorenulls=True).over(back).alias("end"),
                         F.count_if(~rejected).over(back).alias("run"))
             .where(rejected & (F.col("end.status") == S.APPROVED) & F.col("end.own")
                    & _within(F.col("txn_ts"), F.col("end.txn_ts"), minutes)))
    return (tries.select("customer_id", "cell", "run", F.col("txn_ts").alias("attempt_ts"),
                         "end.txn_id", "end.txn_ts", "end.amount_usd")
            .groupBy("customer_id", "cell", "run", "txn_id", "txn_ts", "amount_usd")
            .agg(F.count(F.lit(1)).alias("rejected_attempts"), F.min("attempt_ts").alias("first_attempt_ts"))
            .where(F.col("rejected_attempts") >= attempts)
            .select("txn_id", "customer_id", "txn_ts", "amount_usd", "rejected_attempts", "first_attempt_ts"))


def review_alerts(flagged: DataFrame, segments: Segments = HOURLY) -> DataFrame:
    """One row per transaction with any signal, and a column per signal saying whether it has it.

    ``flagged`` are clean rows with ``is_unusual_amount``. Every signal already carries
    the transaction's own values, so none is joined back to the feed.
    """
    found = {
        "unusual_amounts": flagged.where("is_unusual_amount"),
        "spikes": spikes.spend_spikes(flagged, ordered=False, segments=segments)
                        .withColumnRenamed("current_amount", "amount_usd"),
        "double_charges": suspected_double_charges(flagged, segments=segments),
        "after_rejections": approvals_after_rejections(flagged, segments=segments)}
    signals = None
    for name in SIGNALS:
        part = found[name].select("txn_id", "customer_id", "txn_ts", "amount_usd", F.lit(name).alias("signal"))
        signals = part if signals is None else signals.unionByName(part)
    return signals.groupBy("txn_id", "customer_id", "txn_ts", "amount_usd").agg(
        *[F.max(F.col("signal") == name).alias(name) for name in SIGNALS])


def in_cases(alerts: DataFrame, gap_hours: int = 24) -> DataFrame:
    """``alerts`` with ``case_ts``, the time of the first alert of their customer's case.

    A case ends where the next alert comes more than ``gap_hours`` later. Alerts
    without a time form one case without a time. Alerts of one stretch of that length
    share a case, so each stretch counts as one row when a customer's cases are cut.
    """
    stretch = F.floor(wall_seconds(F.col("txn_ts")) / (gap_hours * 3600))
    placed = alerts.withColumn("stretch", stretch)
    cells = (placed.where(F.col("txn_ts").isNotNull()).groupBy("customer_id", "stretch")
             .agg(F.min("txn_ts").alias("first"), F.max("txn_ts").alias("last")))
    w = Window.partitionBy("customer_id").orderBy("stretch")
    before = F.lag("last").over(w)
    opens = before.isNull() | (F.col("first") > before + F.expr(f"INTERVAL {int(gap_hours)} HOURS"))
    cases = (cells.withColumn("opened", F.when(opens, F.col("first")))
             .select("customer_id", "stretch", F.last("opened", ignorenulls=True).over(w).alias("case_ts")))
    return placed.join(cases, ["customer_id", "stretch"], "left").drop("stretch")


def review_cases(alerts: DataFrame) -> DataFrame:
    """One row per case of :func:`in_cases`: its span, its alerts by signal, and their amount."""
    return alerts.groupBy("customer_id", "case_ts").agg(
        F.min("txn_ts").alias("first_ts"), F.max("txn_ts").alias("last_ts"), F.count(F.lit(1)).alias("alerts"),
        *[F.count_if(F.col(name)).alias(name) for name in SIGNALS],
        F.coalesce(F.sum("amount_usd"), F.lit(0)).cast("decimal(28,2)").alias("alert_usd")).drop("case_ts")
