"""Repair a star that was stored without enforced keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscope import schema as S
from spendscope.functions import rules
from spendscope.operators.checks import assert_valid_star
from spendscope.operators.joins import small_side
from spendscope.operators.modeling import Star
from spendscope.plans.history_jobs import read_history
from spendscope.session import cut_lineage
from spendscope.sources import sinks

SET_ASIDE = "fact_set_aside"


def judged_facts(fact: DataFrame, dim_merchant: DataFrame) -> DataFrame:
    """Distinct fact rows with their flag recomputed, and the ``reason`` that a row can't be kept.

    ``conflicting rows``: other rows with its id differ. ``unknown merchant``: no merchant
    type has its merchant id. Rows with both have both reasons; rows to keep have null.
    """
    types = small_side(dim_merchant.select("merchant_id", "merchant_type", F.lit(True).alias("known")))
    flagged = fact.join(types, "merchant_id", "left").withColumn("is_unusual_amount", rules.unusual_amount())
    rows = flagged.groupBy(*S.FACT_COLUMNS).agg(F.first("known").alias("known"))
    rows = cut_lineage(rows)
    conflicting = small_side(rows.groupBy("txn_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
                             .select(F.col("txn_id").alias("bad_id"), F.lit("conflicting rows").alias("conflict")))
    reasons = F.concat_ws(", ", "conflict", F.when(F.col("known").isNull(), "unknown merchant"))
    return (rows.join(conflicting, F.col("txn_id").eqNullSafe(F.col("bad_id")), "left")
            .select(*S.FACT_COLUMNS, F.nullif(reasons, F.lit("")).alias("reason")))


def repair_star(spark: SparkSession, store: str) -> DataFrame:
    """Repair the star of ``store`` and return its fact table.

    Rows that can't be repaired go to a table of their own. Keys are checked before any
    table gets its next version, so a repair that fails or stops leaves all tables
    readable. Repairing again changes nothing.
    """
    dim_merchant = read_history(spark, store, "dim_merchant")
    judged = cut_lineage(judged_facts(read_history(spark, store, "fact_transaction"), dim_merchant))
    fact = judged.where("reason is null").drop("reason")
    customers = (read_history(spark, store, "dim_customer").select("customer_id")
                 .union(fact.select("customer_id")).distinct())
    assert_valid_star(Star(customers, dim_merchant, fact))
    sinks.write_version(judged.where("reason is not null"), store, SET_ASIDE)
    sinks.write_version(customers, store, "dim_customer")
    sinks.write_version(fact, store, "fact_transaction")
    return read_history(spark, store, "fact_transaction")
