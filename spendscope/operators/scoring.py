"""Per-customer spend model fitted on stored history, used to score new amounts.

The model works on log-scaled amounts, ``sign(a) * ln(1 + |a|)``, so a jump
from 10 to 100 weighs like one from 100 to 1,000. For each customer it keeps
the count, mean and variance of approved historical amounts. Customers with
little history borrow strength from the whole population: their mean and
variance are shrunk toward the global ones with a prior weight of
``prior_rows`` rows. A new approved amount scores ``z = (y - mean) / sd``;
``|z| >= threshold`` marks it as unusual for that customer.

Fitting is one combining aggregation (count, mean, variance) per
customer, so a customer with a large share of history costs one partial row
per map task; the global statistics are scalar subqueries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendscope import schema as S


def log_amount(amount: Column) -> Column:
    """``sign(a) * ln(1 + |a|)`` as a double."""
    a = amount.cast("double")
    return F.signum(a) * F.log1p(F.abs(a))


def fit_spend_model(history: DataFrame, approved_value: str = S.APPROVED) -> DataFrame:
    """Per customer: rows, mean and sum of squared deviations of log amounts."""
    y = log_amount(F.col("amount_usd"))
    rows = history.where((F.col("status") == approved_value) & F.col("amount_usd").isNotNull())
    # Squared deviations from (n - 1) * sample variance: Spark accumulates the
    # variance from central moments, which is numerically stable.
    n = F.count(F.lit(1))
    return rows.groupBy("customer_id").agg(
        n.alias("n"),
        F.avg(y).alias("mean_y"),
        F.coalesce(F.var_samp(y) * (n - 1), F.lit(0.0)).alias("ss_y"))


def score_amounts(rows: DataFrame, model: DataFrame, history: DataFrame,
                  prior_rows: float = 5.0, threshold: float = 3.0,
                  approved_value: str = S.APPROVED) -> DataFrame:
    """Approved ``rows`` with their customer's expected amount and anomaly score."""
    y_hist = log_amount(F.col("amount_usd"))
    hist = history.where((F.col("status") == approved_value) & F.col("amount_usd").isNotNull())
    g_mean = hist.select(F.avg(y_hist)).scalar()
    g_var = hist.select(F.var_samp(y_hist)).scalar()
    k = F.lit(prior_rows)
    n = F.coalesce(F.col("n"), F.lit(0)).cast("double")
    mean = (n * F.coalesce(F.col("mean_y"), F.lit(0.0)) + k * g_mean) / (n + k)
    var = (F.coalesce(F.col("ss_y"), F.lit(0.0)) + k * g_var) / (F.greatest(n - 1, F.lit(0.0)) + k)
    sd = F.sqrt(F.greatest(var, F.lit(1e-12)))
    scored = (rows.where(F.col("status") == approved_value)
                  .join(model, "customer_id", "left")
                  .withColumn("_mean", mean).withColumn("_sd", sd))
    z = (log_amount(F.col("amount_usd")) - F.col("_mean")) / F.col("_sd")
    expected = F.signum(F.col("_mean")) * F.expm1(F.abs(F.col("_mean")))
    return scored.select(
        "txn_id", "customer_id", "txn_ts", "amount_usd",
        n.cast("long").alias("history_rows"),
        F.round(expected, 2).cast(S.AMOUNT_TYPE).alias("expected_amount"),
        z.alias("anomaly_score"),
        F.coalesce(F.abs(z) >= F.lit(threshold), F.lit(False)).alias("is_unusual_for_customer"))


def spend_anomaly_scores(history: DataFrame, clean: DataFrame, **kwargs) -> DataFrame:
    """Fit on ``history`` and score the approved rows of ``clean``."""
    return score_amounts(clean, fit_spend_model(history), history, **kwargs)
