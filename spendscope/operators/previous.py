"""Previous row per key in a total order, safe for very large keys.

``lag()`` over ``Window.partitionBy(customer)`` needs one shuffle and one sort, but
brings each customer's rows into one task. :func:`segments_for` counts the rows per
key first. If none is too large, which is the usual case, plain ``lag`` is used.

Otherwise each key's order is cut into consecutive segments, and the window runs per
(key, segment). Rows with a time are cut by time, rows without one by the first
characters of their id. A segment's first row takes its predecessor from a summary
with one row per segment, the last row of the segment before.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendscope.functions.timefns import wall_seconds

#: Rows of one key, or of one segment, that a task sorts at most.
TARGET_ROWS = 5_000_000

# Widths to choose from, in seconds: a month, a day, an hour, a minute, a second.
_WIDTHS = (30 * 86_400, 86_400, 3600, 60, 1)
# Sort rows without a time, or without an id, after all others.
_AFTER_ALL_TIMES = 2**62
_AFTER_ALL_IDS = chr(0x10FFFF)


@dataclass(frozen=True)
class Segments:
    """How each key's rows are cut: by ``seconds`` of time, or by ``id_chars`` leading id characters.

    ``seconds=None`` leaves every key whole.
    """
    seconds: int | None
    id_chars: int = 0

    def of(self, ts: str, tie: str) -> Column:
        """The segment of a row; segments sort like their rows."""
        timed = F.floor(wall_seconds(F.col(ts)) / F.lit(self.seconds)).cast("long")
        ids = F.coalesce(F.substring(tie, 1, self.id_chars), F.lit(_AFTER_ALL_IDS))
        return F.struct(F.coalesce(timed, F.lit(_AFTER_ALL_TIMES)).alias("time"),
                        F.when(F.col(ts).isNull(), ids).alias("ids"))


WHOLE_KEYS = Segments(None)
#: Used where rows are not counted first.
HOURLY = Segments(3600, 8)


def segments_for(df: DataFrame, key: str | Sequence[str] = "customer_id", ts: str = "txn_ts",
                 tie: str = "txn_id", target_rows: int = TARGET_ROWS) -> Segments:
    """Segments of at most ``target_rows`` rows, as wide as possible.

    Runs one combining count per key, and more only if a key is too large. ``df`` may
    hold more rows than the window will see, such as a feed before it is cleaned, so
    that only a few columns of a table are read. Rows of one second stay together.
    """
    keys = [key] if isinstance(key, str) else list(key)

    def largest(rows: DataFrame, *cell: Column) -> int:
        return rows.groupBy(*keys, *cell).agg(F.count(F.lit(1)).alias("n")).agg(F.max("n")).first()[0] or 0

    if largest(df) <= target_rows:
        return WHOLE_KEYS
    timed, untimed = df.where(F.col(ts).isNotNull()), df.where(F.col(ts).isNull())
    seconds = next((w for w in _WIDTHS if largest(timed, F.floor(wall_seconds(F.col(ts)) / w)) <= target_rows), 1)
    longest = untimed.agg(F.max(F.length(tie))).first()[0] or 0
    id_chars = next((n for n in range(longest) if largest(untimed, F.substring(tie, 1, n)) <= target_rows), longest)
    return Segments(seconds, id_chars)


def with_previous(df: DataFrame, key: str | Sequence[str] = "customer_id", ts: str = "txn_ts",
                  tie: str | Sequence[str] = "txn_id", carry: Sequence[str] = ("amount_usd",),
                  prefix: str = "prev_", segments: Segments = HOURLY) -> DataFrame:
    """Add ``prefix + c`` for each ``c`` in ``carry``: the values of the row before.

    ``key`` is one column or several. Rows are ordered per key by ``ts``, then by
    ``tie`` (one column or several, the first being the id), ascending with nulls
    last. The first row of each key gets nulls. The result equals
    ``lag(c).over(partitionBy(key).orderBy(ts, tie))``, whatever the segments.
    """
    keys = [key] if isinstance(key, str) else list(key)
    ties = [tie] if isinstance(tie, str) else list(tie)
    order = [F.col(c).asc_nulls_last() for c in (ts, *ties)]
    if segments.seconds is None:
        w = Window.partitionBy(*keys).orderBy(*order)
        return df.select("*", *[F.lag(c).over(w).alias(prefix + c) for c in carry])

    rows = df.withColumn("_seg", segments.of(ts, ties[0]))
    place = F.struct(*[x for i, c in enumerate((ts, *ties))
                       for x in (F.col(c).isNull().alias(f"_null{i}"), F.col(c).alias(f"_value{i}"))])
    # Last row of every segment, combined before the shuffle, handed to the next one.
    last = rows.groupBy(*keys, "_seg").agg(F.max_by(F.struct(*carry), place).alias("_last"))
    before = F.lag("_last").over(Window.partitionBy(*keys).orderBy("_seg"))
    handed = (last.withColumn("_from", before).where(F.col("_from").isNotNull())
              .select(*keys, "_seg", *[F.col("_from")[c].alias(c) for c in carry], F.lit(True).alias("_handed")))
    both = rows.withColumn("_handed", F.lit(False)).unionByName(handed, allowMissingColumns=True)
    w = Window.partitionBy(*keys, "_seg").orderBy(F.col("_handed").desc(), *order)
    return (both.select("*", *[F.lag(c).over(w).alias(prefix + c) for c in carry])
            .where(~F.col("_handed")).drop("_seg", "_handed"))
