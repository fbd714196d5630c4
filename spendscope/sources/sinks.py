"""Writers and readers for the stored star schema: Parquet folders or JDBC tables.

Spark writers cannot replace several tables in one transaction. Jobs
therefore check every key before touching any target, and every write
replaces its table as a whole, so re-running a job that stopped half-way
leaves exactly what one uninterrupted run leaves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendscope import schema as S
from spendscope.operators.modeling import Star

STAR_TABLES = {"dim_customer": S.DIM_CUSTOMER, "dim_merchant": S.DIM_MERCHANT,
               "fact_transaction": S.FACT}


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select and cast ``df`` to the columns and types of ``schema``, in its order."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def star_frames(star: Star) -> dict[str, DataFrame]:
    """The three star tables by stored name, conformed to their declared types."""
    frames = {"dim_customer": star.dim_customer, "dim_merchant": star.dim_merchant,
              "fact_transaction": star.fact}
    return {name: conform(df, STAR_TABLES[name]) for name, df in frames.items()}


def write_table(df: DataFrame, target: str, name: str) -> None:
    """Replace the Parquet table ``<target>/<name>`` with ``df``."""
    df.write.mode("overwrite").parquet(f"{target.rstrip('/')}/{name}")


def read_stored(spark: SparkSession, target: str, name: str) -> DataFrame:
    """Read the Parquet table ``<target>/<name>``."""
    return spark.read.parquet(f"{target.rstrip('/')}/{name}")


def _table_versions(spark: SparkSession, store: str, name: str, complete: bool) -> list[int]:
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{store.rstrip('/')}/{name}")
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    pattern = f"{folder.toString()}/version-*" + ("/_SUCCESS" if complete else "")
    found = files.globStatus(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)) or []
    paths = [f.getPath().getParent() if complete else f.getPath() for f in found]
    return sorted(int(p.getName().rpartition("-")[2]) for p in paths)


def complete_versions(spark: SparkSession, store: str, name: str) -> list[str]:
    """Folders of a stored table's versions whose writes were completed, oldest first."""
    return [f"{store.rstrip('/')}/{name}/version-{n}" for n in _table_versions(spark, store, name, complete=True)]


def current_version(spark: SparkSession, store: str, name: str) -> str:
    """Folder of the newest version of a stored table whose write was completed."""
    return complete_versions(spark, store, name)[-1]


def write_version(df: DataFrame, store: str, name: str) -> None:
    """Write ``df`` as the table's next version; earlier versions stay as they are.

    Readers see the new version only once Spark has marked it complete, so a
    write that stops half-way changes nothing. ``df`` may read the table itself.
    """
    taken = _table_versions(df.sparkSession, store, name, complete=False)
    df.write.parquet(f"{store.rstrip('/')}/{name}/version-{taken[-1] + 1 if taken else 1}")


def write_star_parquet(star: Star, target: str, on_written=None) -> None:
    """Replace the three star tables under ``target``; fact last.

    ``on_written(name)`` is called after each table has been written.
    """
    for name, df in star_frames(star).items():
        write_table(df, target, name)
        if on_written:
            on_written(name)


def read_star_parquet(spark: SparkSession, target: str) -> Star:
    """The star stored under ``target``."""
    return Star(*[read_stored(spark, target, n) for n in STAR_TABLES])


# Declared column types of the star in a relational database. Text columns
# are left to the database's unbounded text type (TEXT, CLOB), so long
# merchant-type values are kept whole.
JDBC_COLUMN_TYPES = {
    "dim_customer": None,
    "dim_merchant": "merchant_id INTEGER",
    "fact_transaction": ("merchant_id INTEGER, txn_ts TIMESTAMP, amount_usd DECIMAL(18,2), "
                         "is_unusual_amount BOOLEAN"),
}


def write_star_jdbc(star: Star, url: str, properties: dict | None = None,
                    batch_size: int = 10_000) -> None:
    """Replace the three star tables in a JDBC database, with declared column types.

    Rows go in batches from every partition in parallel; the connection
    settings (``url``, user, password, driver) always come from the caller.
    """
    props = dict(properties or {})
    for name, df in star_frames(star).items():
        writer = df.write.mode("overwrite").option("batchsize", batch_size)
        if JDBC_COLUMN_TYPES[name]:
            writer = writer.option("createTableColumnTypes", JDBC_COLUMN_TYPES[name])
        writer.jdbc(url, name, properties=props)


def read_star_jdbc(spark: SparkSession, url: str, properties: dict | None = None) -> Star:
    """Read the three star tables back over JDBC, with the declared Spark types."""
    props = dict(properties or {})
    props.setdefault("preferTimestampNTZ", "true")
    frames = [conform(spark.read.jdbc(url, name, properties=props), schema)
              for name, schema in STAR_TABLES.items()]
    return Star(*frames)
