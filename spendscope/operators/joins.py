"""Join helpers with explicit size checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lookup tables up to this many rows are broadcast to every task.
DEFAULT_MAX_BROADCAST_ROWS = 100_000

# ... and up to this many bytes of text.
MAX_BROADCAST_BYTES = 16 << 20


def small_side(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` as a broadcast lookup table if it has at most ``max_rows`` rows, else as is.

    Used for lookup tables (merchant types, file manifests) joined to the
    feed: a shuffled join on such a key would send every row of a popular key
    to one task. Rows and bytes are measured before anything is fetched; when the
    table fits, its rows become the broadcast side. Above the bound the join
    stays a shuffled join, where adaptive execution can split skewed
    partitions.
    """
    width = F.octet_length(F.to_json(F.struct(*[F.col(c) for c in df.columns])))
    rows, size = df.limit(max_rows + 1).agg(F.count(F.lit(1)), F.sum(width)).first()
    if rows > max_rows or (size or 0) > MAX_BROADCAST_BYTES:
        return df
    fetched = df.collect()
    return F.broadcast(df.sparkSession.createDataFrame(fetched, df.schema))
