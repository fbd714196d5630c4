"""Data-quality audits of the delivered feed and the stored star.

Every audit is an aggregation (partial, map-side, before its shuffle) or a
join against a small, size-checked table; none needs a per-key window, so a
key, file or customer holding a large share of the rows stays cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendscope import schema as S
from spendscope.functions import rules
from spendscope.functions.timefns import at_time_of_day, date_in_name, wall_seconds
from spendscope.operators.joins import small_side
from spendscope.session import cut_lineage


def count_rows():
    return F.count(F.lit(1))


def status_domain_audit(feed: DataFrame, expected=S.STATUSES) -> DataFrame:
    """Raw status values (null included) outside the expected set, with row counts."""
    odd = F.col("status").isNull() | ~F.col("status").isin(*expected)
    return feed.where(odd).groupBy("status").agg(count_rows().alias("row_count"))


def merchant_type_domain_audit(feed: DataFrame, expected=S.MERCHANT_TYPES) -> DataFrame:
    """Raw merchant types (null included) outside the expected set, whole, with counts."""
    odd = F.col("merchant_type").isNull() | ~F.col("merchant_type").isin(*expected)
    return (feed.where(odd).groupBy("merchant_type")
                .agg(count_rows().alias("row_count"))
                .select("merchant_type",
                        F.length("merchant_type").cast("int").alias("value_length"),
                        "row_count"))


def missing_amount_profile(clean_before_imputation: DataFrame) -> DataFrame:
    """Per status of clean rows: rows, missing amounts before and after rule 2."""
    imputable = rules.is_imputable("amount_usd", "status")
    out = clean_before_imputation.groupBy("status").agg(
        count_rows().alias("txn_count"),
        F.count_if(F.col("amount_usd").isNull()).alias("missing_before"),
        F.count_if(imputable).alias("imputed"))
    return out.withColumn("missing_after", F.col("missing_before") - F.col("imputed"))


def duplicate_id_conflicts(feed: DataFrame) -> DataFrame:
    """Per repeated id: copies, distinct versions (null equal to null) and files.

    Two plain hash aggregations, one per distinct count, joined on the id
    (both sides already hash-partitioned by it). Grouping by (id, version)
    and (id, file) first collapses repeated copies map-side; the equivalent
    double ``count(DISTINCT ...)`` would triple every row through an expand.
    """
    version = F.struct("customer_id", "txn_ts", "amount_usd", "merchant_type", "status")
    per_version = (feed.groupBy("txn_id", version.alias("_version"))
                   .agg(count_rows().alias("_rows"))
                   .groupBy("txn_id")
                   .agg(F.sum("_rows").alias("copies"), count_rows().alias("versions"))
                   .where(F.col("copies") > 1))
    per_file = (feed.select("txn_id", "source_file").distinct()
                .groupBy(F.col("txn_id").alias("_file_txn_id"))
                .agg(count_rows().alias("files")))
    joined = per_version.join(per_file,
                              per_version["txn_id"].eqNullSafe(per_file["_file_txn_id"]))
    return joined.select("txn_id", F.col("copies").cast("long"), "versions", "files")


def pending_to_approved_updates(feed: DataFrame, pending: str = S.PENDING,
                                approved_value: str = S.APPROVED) -> DataFrame:
    """Ids first delivered as pending and re-sent later as approved.

    One aggregation per id finds its first row and its first approved row; as
    the first row is pending, any approved row of the id comes after it.
    """
    pos = F.struct("source_file", "source_line")
    per_id = feed.groupBy("txn_id").agg(
        F.min(F.struct(pos.alias("pos"), F.col("status"))).alias("first"),
        F.min(F.when(F.col("status") == approved_value, pos)).alias("first_approved"))
    return (per_id.where((F.col("first.status") == pending)
                         & F.col("first_approved").isNotNull())
                  .select("txn_id",
                          F.col("first.pos.source_file").alias("first_file"),
                          F.col("first_approved.source_file").alias("approved_file")))


def file_quality_summary(feed: DataFrame) -> DataFrame:
    """Per delivery file: rows, repeated ids, missing amounts, flags and late rows.

    A row repeats when an earlier row (in file order over the whole feed) has
    its id. Each id's first row is found by aggregation, so a file's repeats
    are its rows minus the ids whose first row it holds: no per-id window.
    """
    flagged = rules.unusual_amount("amount_usd", "merchant_type")
    late = F.to_date("txn_ts") < date_in_name(F.col("source_file"))
    per_file = feed.groupBy("source_file").agg(
        count_rows().alias("rows"),
        F.count_if(F.col("amount_usd").isNull()).alias("missing_amounts"),
        F.count_if(flagged).alias("flagged"),
        F.count_if(F.coalesce(late, F.lit(False))).alias("late_rows"))
    # The file of an id's first row is its smallest file name, as the file
    # leads the order; a plain minimum keeps this a hash aggregation.
    firsts = (feed.groupBy("txn_id")
                  .agg(F.min("source_file").alias("source_file"))
                  .groupBy("source_file")
                  .agg(count_rows().alias("first_rows")))
    joined = per_file.join(firsts, "source_file", "left")
    return joined.select(
        "source_file", "rows",
        (F.col("rows") - F.coalesce(F.col("first_rows"), F.lit(0))).alias("repeat_rows"),
        "missing_amounts", "flagged", "late_rows")


def tied_approved_timestamps(clean: DataFrame, approved_value: str = S.APPROVED) -> DataFrame:
    """Per (customer, time) held by two or more approved clean rows."""
    rows = clean.where((F.col("status") == approved_value) & F.col("txn_ts").isNotNull())
    out = rows.groupBy("customer_id", "txn_ts").agg(
        count_rows().alias("tied_rows"),
        F.count_distinct("amount_usd").alias("distinct_amounts"),
        F.min("txn_id").alias("first_txn_id"))
    return out.where(F.col("tied_rows") >= 2)


def late_file_deliveries(files: DataFrame, cutoff: str = "23:30:00") -> DataFrame:
    """Files delivered strictly after ``cutoff`` on their business date."""
    cut = at_time_of_day(F.col("business_date"), cutoff)
    late = files.where(F.col("delivered_at") > cut)
    minutes = F.floor((wall_seconds(F.col("delivered_at")) - wall_seconds(cut)) / 60)
    return late.select("file_name", "business_date", "delivered_at",
                       minutes.cast("long").alias("minutes_late"))


def late_arriving_rows(feed: DataFrame, files: DataFrame) -> DataFrame:
    """Rows dated before the business date of the announced file that delivered them."""
    manifest = small_side(files.select(F.col("file_name").alias("source_file"),
                                       "business_date"))
    joined = feed.where(F.col("txn_ts").isNotNull()).join(manifest, "source_file")
    days = F.datediff(F.col("business_date"), F.to_date("txn_ts"))
    return (joined.where(days > 0)
                  .select("source_file", "source_line", "txn_id", "txn_ts", "business_date",
                          days.cast("int").alias("days_late")))


def feed_manifest_reconciliation(files: DataFrame, feed: DataFrame) -> DataFrame:
    """Announced files against arrived lines: ok, count_mismatch, missing or unannounced.

    The feed is counted per file first, so the join sees one row per file.
    """
    arrived = feed.groupBy(F.col("source_file").alias("file_name")).agg(
        count_rows().alias("actual_rows"))
    both = files.select("file_name", "business_date", "declared_rows") \
        .join(arrived, "file_name", "full_outer")
    actual = F.coalesce(F.col("actual_rows"), F.lit(0)).cast("long")
    announced = F.col("declared_rows").isNotNull()
    outcome = (F.when(announced & (actual == 0), "missing")
                .when(~announced, "unannounced")
                .when(F.col("declared_rows") != actual, "count_mismatch")
                .otherwise("ok"))
    return both.select("file_name", "business_date", "declared_rows",
                       actual.alias("actual_rows"), outcome.alias("outcome"))


def prior_flag_recheck(fact: DataFrame, dim_merchant: DataFrame) -> DataFrame:
    """Stored fact rows whose stored flag differs from the flag rule."""
    dim = small_side(dim_merchant.select("merchant_id", "merchant_type").distinct())
    joined = fact.join(dim, "merchant_id", "left")
    expected = rules.unusual_amount("amount_usd", "merchant_type")
    return (joined.withColumn("expected_flag", expected)
                  .where(F.col("is_unusual_amount") != F.col("expected_flag"))
                  .select("txn_id", "merchant_id", "amount_usd",
                          F.col("is_unusual_amount").alias("stored_flag"),
                          "expected_flag"))


def customer_daily_spend(flagged_clean: DataFrame, approved_value: str = S.APPROVED,
                         rejected: str = S.REJECTED) -> DataFrame:
    """Per customer and transaction date: approved count and total, rejected and flagged rows.

    A combining aggregation over clean rows with a time: partial sums before
    the shuffle, so a very active customer costs one row per map task.
    """
    is_approved = F.coalesce(F.col("status") == approved_value, F.lit(False))
    return (flagged_clean.where(F.col("txn_ts").isNotNull())
            .groupBy("customer_id", F.to_date("txn_ts").alias("txn_date"))
            .agg(F.count_if(is_approved).alias("approved_count"),
                 F.sum(F.when(is_approved, F.col("amount_usd"))).cast("decimal(28,2)")
                  .alias("approved_amount"),
                 F.count_if(F.coalesce(F.col("status") == rejected, F.lit(False)))
                  .alias("rejected_count"),
                 F.count_if("is_unusual_amount").alias("flagged_count")))


def resend_drift_report(feed: DataFrame) -> DataFrame:
    """Per re-sent transaction id: copies and which fields differ between copies.

    A field differs when its copies hold more than one value, null counting
    as a value. As the kept first copy is one of them, ``True`` means some
    later copy disagrees with what keep-first cleaning kept. Each test is a
    min/max and null count per id: one combining aggregation.
    """
    def differs(c: str):
        some_null = F.count(F.lit(1)) > F.count(c)
        some_value = F.count(c) > 0
        return ((F.min(c) != F.max(c)) | (some_null & some_value)).alias(f"{c}_differs")

    fields = ("customer_id", "txn_ts", "amount_usd", "merchant_type", "status")
    out = feed.groupBy("txn_id").agg(count_rows().alias("copies"),
                                     *[F.coalesce(differs(c), F.lit(False)).alias(f"{c}_differs")
                                       for c in fields])
    return out.where(F.col("copies") > 1)


def daily_spend_totals(feed: DataFrame, clean: DataFrame, approved_value: str = S.APPROVED) -> DataFrame:
    """Approved spend by day and merchant type with subtotals, as delivered and without repeated ids.

    ``clean`` is the feed's first row per id. Both sides are summed per day and type
    first; the subtotals are formed from these few rows. The grand total is always there.
    """
    def measured(rows: DataFrame, side: str) -> DataFrame:
        return (rows.where(F.col("status") == approved_value)
                .groupBy(F.to_date("txn_ts").alias("txn_date"), "merchant_type")
                .agg(count_rows().alias(f"{side}_txns"), F.sum("amount_usd").alias(f"{side}_usd")))

    cells = cut_lineage(measured(feed, "delivered").unionByName(measured(clean, "clean"), allowMissingColumns=True))
    sums = []
    for side in ("delivered", "clean"):
        sums += [F.coalesce(F.sum(f"{side}_txns"), F.lit(0)).cast("long").alias(f"{side}_txns"),
                 F.coalesce(F.sum(f"{side}_usd"), F.lit(0)).cast("decimal(28,2)").alias(f"{side}_usd")]
    by = ["txn_date", "merchant_type"]
    level = F.element_at(F.array(*map(F.lit, ("day_type", "day", "type"))), (F.grouping_id() + 1).cast("int"))
    groups = cells.groupingSets([by, by[:1], by[1:]], *by).agg(level.alias("level"), *sums)
    total = cells.agg(*sums).withColumn("level", F.lit("total"))
    return groups.unionByName(total, allowMissingColumns=True).select(
        "level", *by, "delivered_txns", "delivered_usd", "clean_txns", "clean_usd",
        (F.col("delivered_usd") - F.col("clean_usd")).cast("decimal(28,2)").alias("overstated_usd"))
