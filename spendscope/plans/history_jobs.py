"""Merging a day's cleaned feed into a stored history.

A store is a folder of versioned Parquet tables (``fact_transaction``,
``dim_customer``, ``dim_merchant``). A merge writes the merged table as a new
version next to the one it read, and readers switch to it only when it is
complete. A merge that stops half-way therefore leaves the history as it was, and
running it again gives what one uninterrupted run gives. Old versions are left
for the platform's own clean-up. Appending writes the new rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendscope import schema as S
from spendscope.operators import history
from spendscope.operators.cleaning import clean_rows
from spendscope.session import cut_lineage
from spendscope.sources import sinks


def seed_store(store: str, fact: DataFrame | None = None, dim_customer: DataFrame | None = None,
               dim_merchant: DataFrame | None = None) -> None:
    """Write the given star tables as the first versions of a store."""
    for name, df, schema in (("fact_transaction", fact, S.FACT), ("dim_customer", dim_customer, S.DIM_CUSTOMER),
                             ("dim_merchant", dim_merchant, S.DIM_MERCHANT)):
        if df is not None:
            sinks.write_version(sinks.conform(df, schema), store, name)


def read_history(spark: SparkSession, store: str, name: str) -> DataFrame:
    """The newest complete version of a stored table."""
    return spark.read.parquet(sinks.current_version(spark, store, name))


def _replace(spark: SparkSession, df: DataFrame, store: str, name: str) -> DataFrame:
    sinks.write_version(df, store, name)
    return read_history(spark, store, name)


def merge_merchant_dim(spark: SparkSession, feed: DataFrame, store: str) -> DataFrame:
    """Extend the stored merchant dimension with the feed's new types; return it."""
    return _merge_merchant_dim(spark, clean_rows(feed), store)


def _merge_merchant_dim(spark: SparkSession, clean: DataFrame, store: str) -> DataFrame:
    stored = read_history(spark, store, "dim_merchant")
    return _replace(spark, history.merge_merchant_dim(stored, clean), store, "dim_merchant")


def merge_customer_dim(spark: SparkSession, feed: DataFrame, store: str) -> DataFrame:
    """Extend the stored customer dimension with the feed's customers; return it."""
    stored = read_history(spark, store, "dim_customer")
    return _replace(spark, history.merge_customer_dim(stored, clean_rows(feed)), store, "dim_customer")


def _feed_facts(spark: SparkSession, feed: DataFrame, store: str) -> DataFrame:
    flagged = cut_lineage(clean_rows(feed, flag=True))
    dim = _merge_merchant_dim(spark, flagged, store)
    return history.feed_facts(flagged, dim)


def upsert_fact_history(spark: SparkSession, feed: DataFrame, store: str) -> DataFrame:
    """Merge the feed into the stored fact by id (feed rows win); return the history."""
    new_facts = _feed_facts(spark, feed, store)
    stored = read_history(spark, store, "fact_transaction")
    return _replace(spark, history.upsert_facts(stored, new_facts), store, "fact_transaction")


def append_fact_history(spark: SparkSession, feed: DataFrame, store: str) -> DataFrame:
    """Append feed rows whose id the stored fact lacks; return the history.

    Spark makes appended files visible when the write is complete.
    """
    new_facts = _feed_facts(spark, feed, store)
    stored = read_history(spark, store, "fact_transaction")
    # Materialised first: the write adds files to the folder that it compares with.
    fresh = cut_lineage(history.unstored_facts(stored, new_facts))
    sinks.conform(fresh, S.FACT).write.mode("append").parquet(
        sinks.current_version(spark, store, "fact_transaction"))
    return read_history(spark, store, "fact_transaction")
