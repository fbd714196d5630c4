"""Merging a cleaned feed into stored history: dimensions and fact.

The stored star keeps its surrogate merchant ids; new merchant types get ids
after the largest stored one, in order of first appearance in the feed. Id
matching is byte-exact with null equal to null (the unknown type is a type).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendscope import schema as S
from spendscope.operators.joins import small_side
from spendscope.operators.modeling import attach_merchant_id, merchant_dim
from spendscope.operators.ordering import first_appearance_ids, first_places


def merge_merchant_dim(stored: DataFrame, clean: DataFrame) -> DataFrame:
    """Stored merchant-type rows unchanged plus the feed's new types.

    New types are those equal (null-safe) to no stored type; they are numbered
    ``max(stored id) + 1, + 2, ...`` by first appearance in source order. The
    start is a scalar subquery, evaluated once.
    """
    stored_types = small_side(stored.select(F.col("merchant_type").alias("_stored_type")))
    firsts = first_places(clean, "merchant_type", S.SOURCE_ORDER).withColumnRenamed("_first_seen", "_first")
    new_types = firsts.join(stored_types,
                            firsts["merchant_type"].eqNullSafe(stored_types["_stored_type"]),
                            "left_anti")
    start = stored.select(F.coalesce(F.max("merchant_id"), F.lit(0)) + 1).scalar()
    numbered = first_appearance_ids(new_types, "merchant_type", ["_first"],
                                    "merchant_id", start=start)
    return stored.select("merchant_type", "merchant_id").unionByName(numbered)


def merchant_id_drift(stored: DataFrame, clean: DataFrame) -> DataFrame:
    """Merchant types whose stored id and freshly numbered id differ or are absent."""
    fresh = merchant_dim(clean).select(F.col("merchant_type").alias("_fresh_type"),
                                       F.col("merchant_id").alias("fresh_id"))
    old = stored.select("merchant_type", F.col("merchant_id").alias("stored_id"))
    both = old.join(fresh, old["merchant_type"].eqNullSafe(fresh["_fresh_type"]),
                    "full_outer")
    both = both.select(
        F.when(F.col("stored_id").isNotNull() | F.col("merchant_type").isNotNull(),
               F.col("merchant_type")).otherwise(F.col("_fresh_type")).alias("merchant_type"),
        "stored_id", "fresh_id")
    return both.where(~F.col("stored_id").eqNullSafe(F.col("fresh_id"))
                      | F.col("stored_id").isNull() | F.col("fresh_id").isNull())


def merge_customer_dim(stored: DataFrame, clean: DataFrame) -> DataFrame:
    """Distinct customer ids of the stored dimension and of the clean rows."""
    return stored.select("customer_id").unionByName(clean.select("customer_id")).distinct()


def new_customers(clean: DataFrame, stored: DataFrame) -> DataFrame:
    """Clean-feed customers missing from the stored dimension, with first time and count.

    The feed is aggregated per customer before the anti-join, so the join
    sees one row per customer however many rows a customer has.
    """
    per_customer = clean.groupBy("customer_id").agg(
        F.min("txn_ts").alias("first_txn_ts"), F.count(F.lit(1)).alias("txn_count"))
    return per_customer.join(stored.select("customer_id"), "customer_id", "left_anti")


def feed_facts(flagged: DataFrame, merged_dim: DataFrame) -> DataFrame:
    """Clean, flagged feed rows as fact rows, merchant ids from ``merged_dim``."""
    return attach_merchant_id(flagged, merged_dim).select(*S.FACT_COLUMNS)


def upsert_facts(stored_fact: DataFrame, new_facts: DataFrame,
                 columns=S.FACT_COLUMNS) -> DataFrame:
    """History after merging by id: every new row, plus stored rows with other ids.

    A new row replaces all stored rows with its id. Stored rows are kept as
    stored (rows stored twice stay twice). The anti-join reads only the new
    ids; a stored id repeated on many rows is split by adaptive skew handling.
    """
    new_ids = new_facts.select("txn_id")
    kept = stored_fact.join(new_ids, "txn_id", "left_anti").select(*columns)
    return new_facts.select(*columns).unionByName(kept)


def unstored_facts(stored_fact: DataFrame, new_facts: DataFrame) -> DataFrame:
    """New rows whose id is not stored yet."""
    stored_ids = stored_fact.select("txn_id").distinct()
    return new_facts.join(stored_ids, "txn_id", "left_anti").select(*S.FACT_COLUMNS)


def append_new_facts(stored_fact: DataFrame, new_facts: DataFrame) -> DataFrame:
    """History after appending only rows whose id is not stored yet."""
    return stored_fact.select(*S.FACT_COLUMNS).unionByName(unstored_facts(stored_fact, new_facts))
