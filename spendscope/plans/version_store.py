"""A stored table of transaction versions that grows with each delivery.

Every load writes one new folder with the versions that it opened, extended or closed.
Of a version in several folders, the last one counts, so closed versions are never
written again. Folders of loads that stopped half-way are ignored, and files that
were loaded before are skipped: running a load again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscope.operators import versions
from spendscope.operators.ordering import keep_first
from spendscope.sources import sinks

TABLE = "transaction_versions"


def _loads(spark: SparkSession, store: str) -> DataFrame | None:
    paths = sinks.complete_versions(spark, store, TABLE)
    return spark.read.parquet(*paths) if paths else None


def read_versions(spark: SparkSession, store: str) -> DataFrame:
    """All versions, closed and current, as of the last complete load."""
    newest = keep_first(_loads(spark, store), ("txn_id", "version_no"), [F.desc("last_file")])
    return newest.select(*versions.COLUMNS)


def load_files(spark: SparkSession, feed: DataFrame, store: str) -> DataFrame:
    """Add the delivery files of ``feed`` that come after all files loaded before; return all versions."""
    stored = _loads(spark, store)
    if stored is not None:
        feed = feed.where(F.col("source_file") > stored.agg(F.max("last_file")).first()[0])
    last_file = feed.agg(F.max("source_file")).first()[0]
    if last_file is not None:
        runs = versions.delivered_runs(feed)
        if stored is not None:
            current = versions.open_as_runs(read_versions(spark, store))
            runs = runs.unionByName(current.join(feed.select("txn_id").distinct(), "txn_id", "left_semi"),
                                    allowMissingColumns=True)
        sinks.write_version(versions.merged_versions(runs).withColumn("last_file", F.lit(last_file)), store, TABLE)
    return read_versions(spark, store)
