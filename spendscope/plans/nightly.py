"""The nightly load that keeps a history: raw delivery files in, spend spikes out.

Bad files and rows without an id are set aside. The rest is merged into the stored
star, whose earlier merchant ids stay. Keys are checked before anything is replaced, and
the report is stored only after the load. Every table is replaced by a new version, so
a load that stops leaves the history readable, and running it again repairs it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendscope.operators import history, spikes
from spendscope.operators.checks import assert_valid_star
from spendscope.operators.cleaning import clean_rows
from spendscope.operators.modeling import Star
from spendscope.operators.previous import segments_for
from spendscope.plans import ingest
from spendscope.plans.history_jobs import read_history
from spendscope.session import cut_lineage
from spendscope.sources import sinks

REPORT = "spend_spikes"


def load_night(spark: SparkSession, lines: DataFrame, store: str, work: str) -> DataFrame:
    """Load the delivery files of ``lines`` into ``store`` and return the stored report.

    ``work`` gets the landed files, the rejected ones with their reasons, and, as
    ``without_id``, accepted rows that name no transaction or no customer.
    """
    rows = (ingest.ingest_feed(spark, lines, work).accepted
            .withColumnRenamed("file_name", "source_file").withColumnRenamed("line_no", "source_line"))
    has_ids = F.col("txn_id").isNotNull() & F.col("customer_id").isNotNull()
    sinks.write_table(rows.where(~has_ids), work, "without_id")

    clean = cut_lineage(clean_rows(rows.where(has_ids), flag=True))
    merchants = cut_lineage(history.merge_merchant_dim(read_history(spark, store, "dim_merchant"), clean))
    customers = cut_lineage(history.merge_customer_dim(read_history(spark, store, "dim_customer"), clean))
    loaded = cut_lineage(history.feed_facts(clean, merchants))
    assert_valid_star(Star(customers, merchants, loaded))
    merged = history.upsert_facts(read_history(spark, store, "fact_transaction"), loaded)
    for name, table in (("dim_merchant", merchants), ("dim_customer", customers), ("fact_transaction", merged)):
        sinks.write_version(table, store, name)

    fact = read_history(spark, store, "fact_transaction")
    # Stored rows may repeat an id, so the amount also decides their order.
    found = spikes.spend_spikes(fact, ordered=False, segments=segments_for(fact), tie=("txn_id", "amount_usd"))
    sinks.write_version(found.join(loaded.select("txn_id"), "txn_id", "left_semi"), store, REPORT)
    return read_history(spark, store, REPORT)
