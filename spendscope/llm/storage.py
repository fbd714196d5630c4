"""Intermediate tables in the cluster's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendscope.session import scratch_path


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet to a new shared folder and read it back.

    Used where several later steps read one result, or where Spark should know
    a table's real size before it chooses a join: a small table is then
    broadcast, a large one shuffled, by Spark's own threshold.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Text up to this size is broadcast.
MAX_BROADCAST_BYTES = 32 << 20


def broadcast_if_small(df: DataFrame, max_rows: int = 2_000_000) -> DataFrame:
    """``df`` marked for broadcast if it has few rows and little text, else unchanged.

    A larger table is joined by a shuffle.
    """
    texts = [F.octet_length(F.col(f.name)) for f in df.schema if f.dataType == T.StringType()]
    size = sum((F.coalesce(n, F.lit(0)) for n in texts), F.lit(0))
    rows, used = df.limit(max_rows + 1).agg(F.count(F.lit(1)), F.coalesce(F.sum(size), F.lit(0))).first()
    return F.broadcast(df) if rows <= max_rows and used <= MAX_BROADCAST_BYTES else df


def hash_sample(df: DataFrame, id_col: str, share: float | Column) -> DataFrame:
    """About this share of ``df``'s rows (all from 1 on), the same ones each time."""
    place = F.pmod(F.xxhash64(F.lit(1), F.col(id_col)), F.lit(1 << 40)) / F.lit(float(1 << 40))
    return df.where(place < share)
