"""Business rules as column expressions.

Every expression here is a built-in Spark expression, so it is evaluated
inside whole-stage code generation with no Python in the data path. Amounts
stay ``decimal(18,2)`` throughout: spike tests such as ``0.35 >= 5 * 0.07``
fail in floating point.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendscope import schema as S


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_imputable(amount="amount_usd", status="status",
                 rejected: str = S.REJECTED) -> Column:
    """True where a missing amount belongs to a rejected transaction; never null."""
    return _col(amount).isNull() & F.coalesce(_col(status) == F.lit(rejected), F.lit(False))


def impute_rejected(amount="amount_usd", status="status",
                    rejected: str = S.REJECTED) -> Column:
    """Amount with missing values on rejected rows set to 0.00; other nulls stay."""
    return (F.when(is_imputable(amount, status, rejected), F.lit(0).cast(S.AMOUNT_TYPE))
            .otherwise(_col(amount)).cast(S.AMOUNT_TYPE))


def unusual_amount(amount="amount_usd", merchant_type="merchant_type",
                   threshold: str = S.UNUSUAL_AMOUNT_THRESHOLD,
                   international: str = S.INTERNATIONAL) -> Column:
    """Amount strictly above the threshold at an international merchant.

    Never null: a missing amount or merchant type gives false.
    """
    test = (_col(amount) > F.lit(threshold).cast(S.AMOUNT_TYPE)) & \
        (_col(merchant_type) == F.lit(international))
    return F.coalesce(test, F.lit(False))


def is_spike(amount, prev_amount, factor=S.SPIKE_FACTOR) -> Column:
    """``amount >= factor * prev`` with both present, compared in decimal."""
    k = F.lit(factor).cast("decimal(10,0)") if not isinstance(factor, Column) else factor
    return (_col(prev_amount).isNotNull() & _col(amount).isNotNull()
            & (_col(amount) >= k * _col(prev_amount)))


def increase_factor(amount, prev_amount) -> Column:
    """``amount / prev`` rounded half away from zero to 2 places; null after a 0."""
    ratio = _col(amount) / F.nullif(_col(prev_amount), F.lit(0).cast(S.AMOUNT_TYPE))
    return F.round(ratio, 2).cast(S.FACTOR_TYPE)


def ts_order(ts="txn_ts", tie="txn_id") -> list[Column]:
    """Total per-customer order: time ascending with nulls last, then id."""
    return [_col(ts).asc_nulls_last(), _col(tie).asc()]
