"""Exact duplicate texts, found without a hot group ever meeting in one task.

Copies are combined in three steps, and each step compares the whole text as
well as its digest:

1. every map task combines the copies it holds;
2. copies are combined per (digest, salt), so a text that makes up a third of
   the table is spread over ``salts`` tasks;
3. the winners of the salts are combined per digest.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z, and no other letter, in lower case."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     salts: int = 32) -> DataFrame:
    """Which document stays of every group of equal texts; one row per input row.

    Texts are equal if they are identical after lower-casing A-Z; null counts
    as empty. Returns (doc_id, keep_id, group_size, kept, text_sha256), where
    ``keep_id`` is the largest id of the group. Rows that repeat an id and text
    are all counted and share one verdict. A null id is kept only in a group
    without any other id. An empty table gives an empty result. Should two
    different texts ever share a digest, the job stops instead of joining them.
    """
    texts = docs.select(
        F.col(id_col).alias("doc_id"),
        lower_ascii(F.coalesce(F.col(text_col), F.lit(""))).alias("content"))
    digested = texts.select("doc_id", "content",
                            F.unhex(F.sha2(F.col("content"), 256)).alias("digest"))
    salt = F.pmod(F.xxhash64("doc_id"), F.lit(salts)).alias("salt")
    salted = (digested.groupBy("digest", salt, "content")
              .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("copies")))
    groups = (salted.groupBy("digest", "content")
              .agg(F.max("keep_id").alias("keep_id"), F.sum("copies").alias("copies")))
    by_digest = (groups.groupBy("digest")
                 .agg(F.max("keep_id").alias("keep_id"), F.sum("copies").alias("group_size"),
                      F.count(F.lit(1)).alias("texts")))
    checked = by_digest.select(
        "digest", "keep_id",
        F.when(F.col("texts") > 1, F.raise_error(F.lit("two texts share one SHA-256 digest")))
         .otherwise(F.col("group_size")).cast("long").alias("group_size"))
    return (digested.select("doc_id", "digest").join(checked, "digest")
            .select("doc_id", "keep_id", "group_size",
                    F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))


def without_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that :func:`duplicate_groups` keeps, all columns unchanged."""
    kept = (duplicate_groups(docs, id_col, text_col).where("kept")
            .select(F.col("doc_id").alias("_kept_id")))
    return docs.join(kept, docs[id_col].eqNullSafe(kept["_kept_id"]), "left_semi")
