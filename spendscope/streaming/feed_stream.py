"""Structured Streaming over delivery files: first copies, daily counts, spikes.

Delivery files are picked up oldest first, a few per micro-batch. Each
micro-batch keeps the first row per transaction id in (source_file,
source_line) order, drops the ids that earlier batches stored, and stores the
rest beside the stream's checkpoint. No id is forgotten, however old. A batch
reads the ids seen so far as one column of a table, which costs far less than
looking up and writing each id in a state store.

The new rows go to a ``foreachBatch`` sink. The stored rows and the sinks' outputs
have one folder per batch id, which is overwritten when a batch is replayed after
a restart; a replayed batch looks only at the batches before it. So every output
is exactly-once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendscope import schema as S
from spendscope.functions import rules
from spendscope.operators import spikes
from spendscope.operators.cleaning import impute_rejected_amounts
from spendscope.operators.ordering import keep_first
from spendscope.operators.previous import with_previous
from spendscope.session import cut_lineage

# First copies as stored by batch.
_STORED = T.StructType(S.CARD_TXN.fields + [T.StructField("batch_id", T.LongType())])


def read_feed_stream(spark: SparkSession, source: str, files_per_batch: int = 1) -> DataFrame:
    """Delivered rows as a stream of Parquet files, oldest first."""
    return (spark.readStream.schema(S.CARD_TXN)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(source))


def newly_seen(batch: DataFrame, seen: DataFrame | None) -> DataFrame:
    """The first row of ``batch`` per transaction id that is not among the ids ``seen``."""
    firsts = keep_first(batch)
    if seen is None:
        return firsts
    # The ids seen are compared last and alone: they outnumber the batch, and wide rows are slow to sort.
    new = firsts.join(seen.select("txn_id"), "txn_id", "left_anti").select(*batch.columns)
    # A join never matches a missing id, which counts as one id.
    return new if seen.where(F.col("txn_id").isNull()).isEmpty() else new.where(F.col("txn_id").isNotNull())


def run_feed_stream(spark: SparkSession, source: str, checkpoint: str,
                    on_batch: Callable[[DataFrame, int], None],
                    query_name: str = "feed_stream", files_per_batch: int = 1) -> None:
    """Process every file now in ``source``, calling ``on_batch(new_rows, batch_id)``.

    Runs with an available-now trigger: it drains what has arrived and stops.
    Run again with the same ``checkpoint`` to resume with files that arrived
    since. The rows seen first are kept in its folder ``first_copies``.
    """
    firsts = f"{checkpoint.rstrip('/')}/first_copies"

    def handle(batch: DataFrame, batch_id: int) -> None:
        seen = None
        if batch_id:
            seen = (batch.sparkSession.read.schema(_STORED).parquet(firsts)
                    .where(F.col("batch_id") < batch_id))
        newly_seen(batch, seen).write.mode("overwrite").parquet(batch_path(firsts, batch_id))
        on_batch(spark.read.schema(S.CARD_TXN).parquet(batch_path(firsts, batch_id)), batch_id)

    query = (read_feed_stream(spark, source, files_per_batch).writeStream
             .option("checkpointLocation", checkpoint)
             .queryName(query_name)
             .trigger(availableNow=True)
             .foreachBatch(handle)
             .start())
    query.awaitTermination()
    if query.exception():
        raise query.exception()


# --- sinks ------------------------------------------------------------------

def batch_path(folder: str, batch_id: int) -> str:
    return f"{folder.rstrip('/')}/batch_id={batch_id}"


def first_copy_sink(output: str):
    """Store each batch's first copies in its own batch folder."""
    def sink(rows: DataFrame, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(batch_path(output, batch_id))
    return sink


def read_first_copies(spark: SparkSession, output: str) -> DataFrame:
    """All first copies emitted so far."""
    return spark.read.parquet(output).select(*[f.name for f in S.CARD_TXN.fields])


def daily_count_sink(output: str):
    """Per batch, per transaction date: clean rows, flagged rows, approved amount."""
    def sink(rows: DataFrame, batch_id: int) -> None:
        clean = impute_rejected_amounts(rows).where(F.col("txn_ts").isNotNull())
        partial = clean.groupBy(F.to_date("txn_ts").alias("txn_date")).agg(
            F.count(F.lit(1)).alias("txn_count"),
            F.count_if(rules.unusual_amount()).alias("flagged_count"),
            F.sum(F.when(F.col("status") == S.APPROVED, F.col("amount_usd")))
             .alias("approved_amount"))
        partial.write.mode("overwrite").parquet(batch_path(output, batch_id))
    return sink


def read_daily_counts(spark: SparkSession, output: str) -> DataFrame:
    """Per-date totals of all batches' partial counts."""
    partials = spark.read.parquet(output)
    return partials.groupBy("txn_date").agg(
        F.sum("txn_count").cast("long").alias("txn_count"),
        F.sum("flagged_count").cast("long").alias("flagged_count"),
        F.sum("approved_amount").cast("decimal(28,2)").alias("approved_amount"))


# Stored layouts of the streaming spike report (partition columns last).
_CLEAN = T.StructType(S.CARD_TXN.fields + [T.StructField("txn_date", T.DateType()),
                                            T.StructField("batch_id", T.LongType())])
_DAY_LAST = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("last", T.StructType([
        T.StructField("txn_id", T.StringType()),
        T.StructField("txn_ts", T.TimestampNTZType()),
        T.StructField("amount_usd", S.AMOUNT_TYPE)])),
    T.StructField("txn_date", T.DateType()),
])
_REPORT = T.StructType(S.SPIKE_REPORT.fields + [T.StructField("txn_date", T.DateType())])
# Stands for "after every date" when a batch only brings rows without a time.
_AFTER_ALL_DATES = dt.date(9999, 12, 31)


def _overwrite_partitions(df: DataFrame, path: str, *columns: str) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*columns).parquet(path))


def spike_sink(work: str):
    """Keep clean first copies and refresh the spend-spike report from the earliest new row.

    A new row can only change the report from its own place in its
    customer's timeline onwards (it may become a later row's predecessor).
    So each batch recomputes, for each customer it touched, the approved
    rows dated on or after that customer's earliest new date (and rows without
    a time, which come last), seeded with the customer's last approved row
    before that date. One customer's late row leaves the others' history alone. Seeds come from a small table holding each customer's
    last approved row per day, refreshed for the dates a batch touches. Work
    per batch is bounded by how late rows arrive, not by the history length.

    Stored under ``work``: ``clean`` (by txn_date and batch), ``day_last``
    (by txn_date) and ``report`` (by txn_date; one marker row with a null
    ``txn_id`` per rewritten date, so a date whose spikes all vanished is
    still replaced).
    """
    clean_dir, days_dir, report_dir = f"{work}/clean", f"{work}/day_last", f"{work}/report"

    def sink(rows: DataFrame, batch_id: int) -> None:
        spark = rows.sparkSession
        # Writing no rows creates a missing store and replaces no partition.
        _overwrite_partitions(spark.createDataFrame([], _REPORT), report_dir, "txn_date")
        clean = (impute_rejected_amounts(rows)
                 .withColumn("txn_date", F.to_date("txn_ts"))
                 .withColumn("batch_id", F.lit(batch_id).cast("long")))
        _overwrite_partitions(clean, clean_dir, "txn_date", "batch_id")
        stored = (spark.read.schema(_CLEAN).parquet(clean_dir)
                  .where(F.col("status") == S.APPROVED))
        new = stored.where(F.col("batch_id") == batch_id)
        # One row per date a batch touched: bounded by the number of days.
        touched = [r[0] for r in new.select("txn_date").distinct().collect()]
        timed = sorted(d for d in touched if d is not None)

        day_last = (stored.where(F.col("txn_date").isin(timed))
                    .groupBy("customer_id", "txn_date")
                    .agg(F.max_by(F.struct("txn_id", "txn_ts", "amount_usd"),
                                  F.struct("txn_ts", "txn_id")).alias("last")))
        _overwrite_partitions(day_last.select(*[f.name for f in _DAY_LAST.fields]),
                              days_dir, "txn_date")
        if not touched:
            return

        start = timed[0] if timed else _AFTER_ALL_DATES
        in_range = (F.col("txn_date") >= F.lit(start)) | F.col("txn_date").isNull()
        day = F.coalesce("txn_date", F.lit(_AFTER_ALL_DATES))
        affected = cut_lineage(new.groupBy("customer_id").agg(F.min(day).alias("since")))
        seeds = (spark.read.schema(_DAY_LAST).parquet(days_dir)
                 .join(affected, "customer_id").where(F.col("txn_date") < F.col("since"))
                 .groupBy("customer_id")
                 .agg(F.max_by("last", F.struct("last.txn_ts", "last.txn_id")).alias("s"))
                 .select("customer_id", "s.txn_id", "s.txn_ts", "s.amount_usd",
                         F.lit(True).alias("_seed")))
        timeline = (stored.where(in_range).join(affected, "customer_id").where(day >= F.col("since"))
                    .select("customer_id", "txn_id", "txn_ts", "amount_usd",
                            F.lit(False).alias("_seed"))
                    .unionByName(seeds))
        with_prev = (with_previous(timeline, carry=("amount_usd", "txn_id", "txn_ts"))
                     .withColumnRenamed("prev_amount_usd", "prev_amount"))
        fresh = (spikes.mark_spikes(with_prev).where(~F.col("_seed"))
                 .select(*spikes.REPORT_COLUMNS)
                 .withColumn("txn_date", F.to_date("txn_ts")))

        previous = (spark.read.schema(_REPORT).parquet(report_dir)
                    .where(in_range & F.col("txn_id").isNotNull()))
        kept = (previous.join(affected, "customer_id", "left")
                .where(F.col("since").isNull() | (day < F.col("since"))))
        # Every spike, earlier or new, is a stored row.
        dates = stored.where(in_range).select("txn_date").distinct()
        markers = dates.select(*[F.lit(None).cast(f.dataType).alias(f.name)
                                 for f in S.SPIKE_REPORT.fields], "txn_date")
        merged = cut_lineage(kept.select(*[f.name for f in _REPORT.fields])
                             .unionByName(fresh).unionByName(markers))
        _overwrite_partitions(merged, report_dir, "txn_date")

    return sink


def read_spike_report(spark: SparkSession, work: str) -> DataFrame:
    """The current spend-spike report, in report order."""
    report = (spark.read.schema(_REPORT).parquet(f"{work}/report")
              .where(F.col("txn_id").isNotNull()))
    return spikes.sort_report(report.select(*spikes.REPORT_COLUMNS))
