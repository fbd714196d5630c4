"""Versions of a transaction: what each re-send changed, and when.

A delivered row opens a version if it is the first of its id or differs from the row
before it; other rows are copies of the open version. A return to earlier values is a
new version. Rows are compared within each file first, so an id sent very many times
reaches the comparison across files as one row per change and file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VALUES = ("customer_id", "txn_ts", "amount_usd", "merchant_type", "status")
COLUMNS = ("txn_id", "version_no", *VALUES, "from_file", "from_line", "to_file", "to_line", "copies")

def _numbered_changes(rows: DataFrame, keys: tuple[str, ...], order: tuple[str, ...]) -> DataFrame:
    """``rows`` with ``change``, counting per key the rows that differ from the one before."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return (rows.withColumn("_same", F.col("value").eqNullSafe(F.lag("value").over(w)))
            .withColumn("change", F.count_if(~F.col("_same")).over(w)).drop("_same"))


def delivered_runs(feed: DataFrame) -> DataFrame:
    """Unbroken copies within one file: id, values, place of the first, number of copies."""
    rows = feed.select("txn_id", "source_file", "source_line", F.struct(*VALUES).alias("value"))
    return (_numbered_changes(rows, ("txn_id", "source_file"), ("source_line",))
            .groupBy("txn_id", F.col("source_file").alias("from_file"), "change")
            .agg(F.min("source_line").alias("from_line"), F.first("value").alias("value"),
                 F.count(F.lit(1)).alias("copies"))
            .drop("change"))


def open_as_runs(versions: DataFrame) -> DataFrame:
    """Current versions in the form of :func:`delivered_runs`, so that later rows continue them."""
    return versions.where(F.col("to_file").isNull()).select(
        "txn_id", "from_file", "from_line", F.struct(*VALUES).alias("value"), "copies", "version_no")


def merged_versions(runs: DataFrame) -> DataFrame:
    """All versions of the ids in ``runs``; a stored open version keeps its number."""
    if "version_no" not in runs.columns:
        runs = runs.withColumn("version_no", F.lit(None).cast("long"))
    merged = (_numbered_changes(runs, ("txn_id",), ("from_file", "from_line"))
              .groupBy("txn_id", "change")
              .agg(F.min(F.struct("from_file", "from_line")).alias("start"), F.first("value").alias("value"),
                   F.sum("copies").alias("copies"), F.max("version_no").alias("stored_no")))
    by_id = Window.partitionBy("txn_id").orderBy("change")
    first_no = F.coalesce(F.first("stored_no").over(by_id), F.lit(1))
    return (merged.withColumn("version_no", first_no + F.col("change") - 1)
            .withColumn("next", F.lead("start").over(by_id))
            .select("txn_id", "version_no", "value.*", "start.*", F.col("next.from_file").alias("to_file"),
                    F.col("next.from_line").alias("to_line"), "copies").select(*COLUMNS))


def as_of_file(versions: DataFrame, file_name: str) -> DataFrame:
    """The transactions as they stood after ``file_name`` had been delivered."""
    return versions.where((F.col("from_file") <= file_name)
                          & (F.col("to_file").isNull() | (F.col("to_file") > file_name)))
