"""Readers for the stored Parquet tables of a data folder.

Every table lives at ``<folder>/<name>.parquet``. Readers are lazy: filters
and projections written later are pushed into the Parquet scan by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table of ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def card_txn(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered transaction lines, one row per data line of a delivery file."""
    return read_table(spark, folder, "card_txn")


def feed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery manifest: one row per announced file."""
    return read_table(spark, folder, "feed_files")


def feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw delivery files as text, one row per physical line."""
    return read_table(spark, folder, "feed_lines")


def prior_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Fact table stored by an earlier load."""
    return read_table(spark, folder, "prior_fact")


def prior_customer_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Customer dimension stored by an earlier load."""
    return read_table(spark, folder, "prior_customer_dim")


def prior_merchant_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Merchant-type dimension stored by an earlier load."""
    return read_table(spark, folder, "prior_merchant_dim")
