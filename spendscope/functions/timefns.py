"""Time helpers for wall-clock (``timestamp_ntz``) values, free of any time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def wall_seconds(ts: Column) -> Column:
    """Whole seconds since 1970-01-01 00:00:00 of a wall-clock time (fraction dropped)."""
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("long")
    return days * 86400 + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def at_time_of_day(day: Column, hhmmss: str) -> Column:
    """The wall-clock time ``hhmmss`` on date ``day``."""
    return F.to_timestamp_ntz(F.concat(day.cast("string"), F.lit(" " + hhmmss)),
                              F.lit("yyyy-MM-dd HH:mm:ss"))


def date_in_name(name: Column, prefix: str = "txn_") -> Column:
    """The ``yyyyMMdd`` date written right after ``prefix`` in a file name; null if none."""
    digits = F.regexp_extract(name, prefix + r"(\d{8})", 1)
    return F.try_to_date(F.nullif(digits, F.lit("")), "yyyyMMdd")


def seconds_between(earlier: Column, later: Column) -> Column:
    """Whole seconds from one wall-clock time to a later one, rounded down."""
    def micros(ts: Column) -> Column:
        fraction = F.date_part(F.lit("SECOND"), ts) % 1
        return wall_seconds(ts) * 1_000_000 + (fraction * 1_000_000).cast("long")

    return F.floor((micros(later) - micros(earlier)) / 1_000_000).cast("long")
