"""Read delivery CSV files straight from storage into typed feed rows.

Each file has a header row; columns are found by name, so their order may
differ and extra columns are ignored. All files read together must share
one header. Parsing is strict: a malformed row (too few or too many fields),
a missing required column, files whose headers disagree, or a non-missing
amount or time that does not parse all raise instead of loading partial or
guessed values. Empty fields and "not available" tokens are missing.

Every row keeps its place in its file. The scan order within a file is
(file block start, position within the block); numbering rows in that order
per file gives ``source_line`` (the header is line 1), so keep-first cleaning
behaves as on the source files, however the files were split into tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscope import schema as S
from spendscope.functions import parsing
from spendscope.operators.joins import small_side
from spendscope.operators.ordering import number_rows


class FeedFormatError(ValueError):
    """A delivery file does not have the expected columns."""


def _checked(value, parsed, what: str):
    """``parsed``, raising when the text is present but did not parse."""
    return F.when(value.isNotNull() & parsed.isNull(),
                  F.raise_error(F.concat(F.lit(f"unparsable {what}: "), value))) \
        .otherwise(parsed)


def read_transactions(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Typed feed rows (the ``card_txn`` columns) from delivery CSV files.

    Sets ``spark.sql.csv.parser.columnPruning.enabled`` to false on the
    session: with pruning, rows with too few or too many fields pass
    unnoticed when only some columns are read.
    """
    spark.conf.set("spark.sql.csv.parser.columnPruning.enabled", "false")
    raw = (spark.read.option("header", True).option("inferSchema", False)
           .option("enforceSchema", False).option("mode", "FAILFAST")
           .option("escape", '"').csv(path))
    absent = [c for c in S.CSV_COLUMNS if c not in raw.columns]
    if absent:
        raise FeedFormatError(f"delivery files lack columns: {', '.join(absent)}")
    text = {ours: parsing.missing_to_null(F.col(theirs))
            for theirs, ours in S.CSV_COLUMNS.items()}
    positioned = raw.select(
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_in_block"),
        text["txn_id"].alias("txn_id"),
        text["customer_id"].alias("customer_id"),
        _checked(text["txn_ts"], parsing.parse_time(text["txn_ts"]), "time").alias("txn_ts"),
        _checked(text["amount_usd"], parsing.parse_amount(text["amount_usd"]),
                 "amount").alias("amount_usd"),
        text["merchant_type"].alias("merchant_type"),
        text["status"].alias("status"))
    numbered = number_rows(positioned, ["source_file", "_block", "_in_block"], name="_rank")
    first_rank = small_side(numbered.groupBy("source_file").agg(F.min("_rank").alias("_first")))
    lines = numbered.join(first_rank, "source_file")
    return lines.select(
        "source_file",
        (F.col("_rank") - F.col("_first") + 2).alias("source_line"),
        "txn_id", "customer_id", "txn_ts", "amount_usd", "merchant_type", "status")
