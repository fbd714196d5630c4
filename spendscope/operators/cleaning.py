"""The cleaning rules of the daily job, in their fixed order.

1. keep the first row per transaction id in delivery order;
2. set missing amounts of rejected transactions to 0.00;
3. flag amounts above 1500.00 at international merchants.

Deduplication comes first, so a later copy never changes a kept row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendscope import schema as S
from spendscope.functions import rules
from spendscope.operators.ordering import keep_first


def impute_rejected_amounts(df: DataFrame, amount: str = "amount_usd",
                            status: str = "status", rejected: str = S.REJECTED,
                            flag_column: str | None = None) -> DataFrame:
    """Rule 2: a missing amount on a row whose status is exactly ``rejected`` becomes 0.00.

    Other missing amounts stay missing; ``'Rechazada'`` or ``'rechazada '`` is not
    rejected. With ``flag_column`` the result also says which rows were set.
    """
    if flag_column:
        df = df.withColumn(flag_column, rules.is_imputable(amount, status, rejected))
    return df.withColumn(amount, rules.impute_rejected(amount, status, rejected))


def flag_unusual_amounts(df: DataFrame, name: str = "is_unusual_amount",
                         threshold: str = S.UNUSUAL_AMOUNT_THRESHOLD,
                         international: str = S.INTERNATIONAL) -> DataFrame:
    """Rule 3: flag amounts strictly above ``threshold`` at international merchants."""
    return df.withColumn(name, rules.unusual_amount(
        "amount_usd", "merchant_type", threshold, international))


def clean_rows(feed: DataFrame, flag: bool = False) -> DataFrame:
    """Rules 1 and 2 (and 3 with ``flag=True``) over delivered feed rows.

    The source-order columns are kept so later steps (merchant numbering) can
    still tell which row came first.
    """
    cleaned = impute_rejected_amounts(keep_first(feed))
    return flag_unusual_amounts(cleaned) if flag else cleaned


def approved(df: DataFrame, status: str = "status",
             approved_value: str = S.APPROVED) -> DataFrame:
    """Rows whose status is exactly ``approved_value``."""
    return df.where(F.col(status) == F.lit(approved_value))
