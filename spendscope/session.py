"""Session helpers: recommended settings and the shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs rely on. Adaptive execution re-plans joins from measured
# sizes (broadcasting only sides that turned out small) and splits skewed join
# partitions; CSV column pruning is off so that malformed rows are always seen.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.csv.parser.columnPruning.enabled": "false",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply :data:`RECOMMENDED_CONF` to a running session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Read from the running context, or from ``spark.checkpoint.dir``. Jobs that
    cut lineage or stage intermediate tables write there, because executors
    may be lost at any time and a machine-local folder would not survive it.
    Only when the session runs in local mode (every task on this machine)
    and no folder is set is a new local folder used.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not found and sc.master.startswith("local"):
        found = tempfile.mkdtemp(prefix="spendscope-checkpoints-")
    if not found:
        raise RuntimeError(
            "no checkpoint folder: set spark.checkpoint.dir to a shared folder")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(found)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unique folder name under the shared checkpoint folder."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/{label}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return it.

    Used where one intermediate result feeds several outputs (so it is
    computed once) or where later steps must see exactly the same rows. The rows
    are kept as Parquet: they take little space, and each step reads only its columns.
    """
    path = scratch_path(df.sparkSession, "rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
