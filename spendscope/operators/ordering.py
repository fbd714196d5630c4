"""Order-dependent operators: keep-first deduplication and gap-free numbering.

The delivered feed has an explicit order, (source_file, source_line). Spark
DataFrames have no implicit row order, so every "first" here is defined by
ordering columns that travel with the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendscope import schema as S
from spendscope.session import checkpoint_dir

# Stands for a missing number, which comes first.
_BEFORE_ALL_NUMBERS = -2**63


def _cols(cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def keep_first(df: DataFrame, keys: Sequence[str] = ("txn_id",),
               order_by: Sequence = S.SOURCE_ORDER) -> DataFrame:
    """One whole row per key: the first in ``order_by`` order.

    ``row_number() == 1`` is planned as a partial ``WindowGroupLimit`` before
    the shuffle and a final one after it, so each map task sends at most one
    row per key: a key holding a large share of all rows (a group of re-sent
    copies) collapses before the exchange instead of landing on one reducer.
    Exact copies collapse to one row; re-running on the output is a no-op.
    """
    w = Window.partitionBy(*keys).orderBy(*_cols(order_by))
    return (df.withColumn("_first_rank", F.row_number().over(w))
              .where(F.col("_first_rank") == 1)
              .drop("_first_rank"))


def number_rows(df: DataFrame, order_by: Sequence, name: str = "row_number",
                partitions: int | None = None) -> DataFrame:
    """Number all rows 1..N in ``order_by`` order without a single-task window.

    A global ``row_number()`` would pull every row into one task. Instead the
    rows are range-partitioned and sorted (each range stays bounded even when
    one file or key is huge; without ``partitions``, adaptive execution sizes
    the ranges), the sorted result is checkpointed so both passes
    below see identical partitions, each partition's size is counted, and a
    running total of those counts gives every partition its starting offset.
    The offset table has one row per partition, so broadcasting it is bounded.
    Rows tied on ``order_by`` are numbered in an arbitrary but stable order.
    """
    ranged = (df.repartitionByRange(partitions, *_cols(order_by)) if partitions
              else df.repartitionByRange(*_cols(order_by)))
    checkpoint_dir(df.sparkSession)
    ordered = ranged.sortWithinPartitions(*_cols(order_by)).checkpoint()
    # monotonically_increasing_id() = partition index << 33 | position in partition.
    tagged = (ordered.withColumn("_mid", F.monotonically_increasing_id())
                     .withColumn("_part", F.shiftright(F.col("_mid"), 33))
                     .withColumn("_pos", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))))
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part").rowsBetween(
            Window.unboundedPreceding, -1))).alias("_offset"))
    return (tagged.join(F.broadcast(offsets), "_part")
                  .withColumn(name, F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_pos") + 1)
                  .drop("_mid", "_part", "_pos", "_offset"))


def first_places(df: DataFrame, value: str, order_by: Sequence) -> DataFrame:
    """Each distinct value of ``value`` with its first place in ``order_by`` order, as ``_first_seen``."""
    *lead, last = order_by
    if lead and isinstance(last, str) and isinstance(df.schema[last].dataType, (T.IntegerType, T.LongType)):
        # The least number per value and leading columns is found by hashing. Text can
        # only be compared in sorted rows, so few rows must be left for it.
        names = [f"_order{i}" for i in range(len(lead) + 1)]
        number = F.coalesce(F.col(last).cast("long"), F.lit(_BEFORE_ALL_NUMBERS))
        df = (df.groupBy(value, *[c.alias(n) for c, n in zip(_cols(lead), names)])
                .agg(F.min(number).alias(names[-1])))
        order_by = names
    return (df.groupBy(value)
              .agg(F.min(F.struct(*_cols(order_by))).alias("_first_seen")))


def first_appearance_ids(df: DataFrame, value: str, order_by: Sequence,
                         id_name: str, start: Column | int = 1) -> DataFrame:
    """Distinct values of ``value`` numbered ``start, start+1, ...`` by first appearance.

    Nulls count as one value. The aggregation is partial (map-side), and its one
    row per value is numbered by :func:`number_rows`, so no task sees all values
    however many there are.
    """
    first = first_places(df, value, order_by)
    start_col = F.lit(start) if isinstance(start, int) else start
    numbered = number_rows(first, ["_first_seen"], "_appearance").withColumn(
        id_name, (F.col("_appearance") - 1 + start_col).cast("int"))
    return numbered.select(value, id_name)
