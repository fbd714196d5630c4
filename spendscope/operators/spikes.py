"""Spend-spike detection: approved transactions worth at least ``factor`` times
the same customer's previous approved transaction.

Only approved rows take part, so a rejected or pending row is never anyone's
predecessor; the time gap to the predecessor is unlimited. Amounts and the
factor are compared in decimal. ``increase_factor`` is display-only: a zero
predecessor gives a null factor but the row is still tested on the amounts,
so 0 after 0 and -20 after -10 are reported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendscope import schema as S
from spendscope.functions import rules
from spendscope.operators.cleaning import approved
from spendscope.functions.timefns import wall_seconds
from spendscope.operators.previous import HOURLY, Segments, with_previous

REPORT_COLUMNS = ("txn_id", "customer_id", "txn_ts", "prev_amount", "current_amount",
                  "increase_factor")


def approved_with_previous(rows: DataFrame, approved_value: str = S.APPROVED,
                           segments: Segments = HOURLY, batch_keys=(),
                           keep=(), tie="txn_id") -> DataFrame:
    """Approved rows with the previous approved row's amount, id and time.

    Adds ``prev_amount``, ``prev_txn_id`` and ``prev_txn_ts``; per customer the
    order is ``txn_ts`` ascending with nulls last, then ``tie``. With
    ``batch_keys`` (e.g. a business date) each batch is its own history.
    Only the columns the report needs travel through the shuffle, plus
    ``keep``.
    """
    batch_keys = list(batch_keys)
    slim = approved(rows, approved_value=approved_value).select(
        *batch_keys, "txn_id", "customer_id", "txn_ts", "amount_usd", *keep)
    out = with_previous(slim, key=[*batch_keys, "customer_id"], tie=tie,
                        carry=("amount_usd", "txn_id", "txn_ts"),
                        prefix="prev_", segments=segments)
    return out.withColumnRenamed("prev_amount_usd", "prev_amount")


def previous_approved_amount(rows: DataFrame, segments: Segments = HOURLY) -> DataFrame:
    """Each approved row with ``prev_amount``, the customer's previous approved amount."""
    return approved_with_previous(rows, segments=segments).select(
        "txn_id", "customer_id", "txn_ts", "amount_usd", "prev_amount")


def spike_condition(factor=S.SPIKE_FACTOR, missing_amount: str = "skip"):
    """The reporting test on ``amount_usd`` and ``prev_amount``.

    ``missing_amount="report"`` also reports a row with no amount after a
    known previous amount (its factor and current amount stay null).
    """
    test = rules.is_spike("amount_usd", "prev_amount", factor)
    if missing_amount == "report":
        return test | (F.col("amount_usd").isNull() & F.col("prev_amount").isNotNull())
    if missing_amount != "skip":
        raise ValueError("missing_amount must be 'skip' or 'report'")
    return test


def mark_spikes(with_prev: DataFrame, factor=S.SPIKE_FACTOR,
                missing_amount: str = "skip") -> DataFrame:
    """Keep the reported rows and add ``current_amount`` and ``increase_factor``."""
    return (with_prev.where(spike_condition(factor, missing_amount))
                     .withColumn("current_amount", F.col("amount_usd"))
                     .withColumn("increase_factor",
                                 rules.increase_factor("amount_usd", "prev_amount")))


def sort_report(report: DataFrame) -> DataFrame:
    """Order by customer (binary), time with nulls last, then id."""
    return report.orderBy(F.col("customer_id").asc(), F.col("txn_ts").asc_nulls_last(),
                          F.col("txn_id").asc())


def spend_spikes(rows: DataFrame, factor=S.SPIKE_FACTOR, missing_amount: str = "skip",
                 ordered: bool = True, segments: Segments = HOURLY, tie="txn_id") -> DataFrame:
    """The spend-spike report over cleaned (or stored) transaction rows.

    ``segments`` bounds the work per task of the predecessor step
    (see :func:`spendscope.operators.previous.segments_for`).
    """
    with_prev = approved_with_previous(rows, segments=segments, tie=tie)
    report = mark_spikes(with_prev, factor, missing_amount).select(*REPORT_COLUMNS)
    return sort_report(report) if ordered else report


def spike_predecessors(rows: DataFrame, factor=S.SPIKE_FACTOR, segments: Segments = HOURLY) -> DataFrame:
    """Each spike with the id and time of the approved row it was compared with."""
    return mark_spikes(approved_with_previous(rows, segments=segments), factor).select(
        "txn_id", "customer_id", "txn_ts", "prev_txn_id", "prev_txn_ts", "prev_amount",
        "current_amount", "increase_factor")


def flag_and_spike_alerts(flagged_rows: DataFrame, factor=S.SPIKE_FACTOR,
                          approved_value: str = S.APPROVED, segments: Segments = HOURLY) -> DataFrame:
    """Cleaned rows that are flagged as unusual, a spend spike, or both.

    ``flagged_rows`` are clean rows carrying ``is_unusual_amount``. Spikes are
    approved rows, so approved rows take their spike mark from the
    predecessor step (which carries the flag along) and other rows can only
    be flagged: the two parts are unioned, with no join back on the id.
    """
    cols = ("txn_id", "customer_id", "txn_ts", "amount_usd", "is_unusual_amount", "is_spike")
    approved_part = (approved_with_previous(flagged_rows, approved_value, segments,
                                            keep=("is_unusual_amount",))
                     .withColumn("is_spike", spike_condition(factor))
                     .where(F.col("is_unusual_amount") | F.col("is_spike")))
    other_part = (flagged_rows
                  .where(~F.coalesce(F.col("status") == F.lit(approved_value), F.lit(False))
                         & F.col("is_unusual_amount"))
                  .withColumn("is_spike", F.lit(False)))
    return approved_part.select(*cols).unionByName(other_part.select(*cols))


def customer_spike_summary(rows: DataFrame, factor=S.SPIKE_FACTOR, segments: Segments = HOURLY) -> DataFrame:
    """Per customer with spikes: count, largest non-null factor, earliest spike time."""
    spikes = spend_spikes(rows, factor, ordered=False, segments=segments)
    return spikes.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("spike_count"),
        F.max("increase_factor").alias("max_factor"),
        F.min("txn_ts").alias("first_spike_ts"))


def spike_factor_sweep(rows: DataFrame, factors=(2, 3, 5, 10), segments: Segments = HOURLY) -> DataFrame:
    """Number of spikes for each threshold factor, from one pass over the rows.

    The predecessor step runs once; each factor is one conditional count in
    the same final aggregation, so adding factors adds no pass over the data.
    """
    with_prev = approved_with_previous(rows, segments=segments)
    counts = with_prev.agg(*[
        F.count_if(rules.is_spike("amount_usd", "prev_amount", k)).alias(f"k{k}")
        for k in factors])
    stack = ", ".join(f"{k}, k{k}" for k in factors)
    return counts.selectExpr(f"stack({len(factors)}, {stack}) AS (factor, spike_count)") \
                 .select(F.col("factor").cast("int"), F.col("spike_count").cast("long"))


def largest_spikes(rows: DataFrame, n: int = 100, factor=S.SPIKE_FACTOR, segments: Segments = HOURLY) -> DataFrame:
    """The ``n`` spikes with the largest non-null factor, ties by id; ranked 1..n.

    The limit is the feature (a triage list). Spark plans it as a per-partition
    top-n followed by a merge of those small lists.
    """
    top = (spend_spikes(rows, factor, ordered=False, segments=segments)
           .where(F.col("increase_factor").isNotNull())
           .orderBy(F.col("increase_factor").desc(), F.col("txn_id").asc())
           .limit(n))
    # At most n rows reach this window, so numbering them in one task is bounded.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(
        F.col("increase_factor").desc(), F.col("txn_id").asc())).cast("int"))
    return ranked.select("rank", *REPORT_COLUMNS)


def spike_streaks(rows: DataFrame, days: int = 7, factor=S.SPIKE_FACTOR, segments: Segments = HOURLY) -> DataFrame:
    """Spikes that follow the same customer's previous spike within ``days`` days.

    Spikes are ordered per customer like the report (time, nulls last, then
    id); a spike is listed when it and its predecessor spike both have a time
    and it comes at most ``days`` days after it. The predecessor step is the
    segmented one, so a customer with very many spikes is still split.
    """
    spike_rows = spend_spikes(rows, factor, ordered=False, segments=segments).select("txn_id", "customer_id",
                                                                  "txn_ts")
    with_prev = with_previous(spike_rows, carry=("txn_id", "txn_ts"), prefix="prev_spike_", segments=segments)
    within = (F.col("txn_ts").isNotNull() & F.col("prev_spike_txn_ts").isNotNull()
              & (F.col("txn_ts") <= F.col("prev_spike_txn_ts") + F.expr(f"INTERVAL {int(days)} DAYS")))
    gap = wall_seconds(F.col("txn_ts")) - wall_seconds(F.col("prev_spike_txn_ts"))
    return with_prev.where(within).select(
        "txn_id", "customer_id", "txn_ts", "prev_spike_txn_id", "prev_spike_txn_ts",
        gap.cast("long").alias("seconds_since_prev"))


def customer_spike_rate(rows: DataFrame, factor=S.SPIKE_FACTOR,
                        approved_value: str = S.APPROVED, segments: Segments = HOURLY) -> DataFrame:
    """Per customer with approved rows: approved rows, spikes and spikes per approved row.

    Both are counted in one pass over the approved rows. Rows without a customer have
    no history in common, so none of them is a spike.
    """
    with_prev = approved_with_previous(rows, approved_value, segments)
    spike = spike_condition(factor) & F.col("customer_id").isNotNull()
    counts = with_prev.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("approved_count"), F.count_if(spike).alias("spike_count"))
    return counts.withColumn("spike_rate", F.col("spike_count") / F.col("approved_count"))
