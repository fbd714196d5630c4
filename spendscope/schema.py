"""Table schemas, column names and the feed's fixed literals.

The feed is Spanish-language: the status and merchant-type literals below are
the values the delivery files carry, so they are the defaults of every rule.
Text comparisons against them are byte-exact (no trimming, no case folding).
"""

from __future__ import annotations

from pyspark.sql import types as T

# Feed literals: transaction status values and merchant-type values.
APPROVED = "aprobada"
REJECTED = "rechazada"
PENDING = "pendiente"
STATUSES = (APPROVED, REJECTED, PENDING)
DOMESTIC = "nacional"
INTERNATIONAL = "internacional"
MERCHANT_TYPES = (DOMESTIC, INTERNATIONAL)

# Business-rule constants: amounts strictly above this, at international
# merchants, are flagged; an approved amount at least this many times the
# customer's previous approved amount is a spend spike.
UNUSUAL_AMOUNT_THRESHOLD = "1500.00"
SPIKE_FACTOR = 5

AMOUNT_TYPE = T.DecimalType(18, 2)
FACTOR_TYPE = T.DecimalType(21, 2)

# Source-order columns of the delivered feed: file name, then line number.
SOURCE_ORDER = ("source_file", "source_line")

CARD_TXN = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("source_line", T.LongType()),
    T.StructField("txn_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("txn_ts", T.TimestampNTZType()),
    T.StructField("amount_usd", AMOUNT_TYPE),
    T.StructField("merchant_type", T.StringType()),
    T.StructField("status", T.StringType()),
])

FACT_COLUMNS = ("txn_id", "customer_id", "merchant_id", "txn_ts", "amount_usd",
                "status", "is_unusual_amount")

FACT = T.StructType([
    T.StructField("txn_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("merchant_id", T.IntegerType()),
    T.StructField("txn_ts", T.TimestampNTZType()),
    T.StructField("amount_usd", AMOUNT_TYPE),
    T.StructField("status", T.StringType()),
    T.StructField("is_unusual_amount", T.BooleanType()),
])

DIM_CUSTOMER = T.StructType([T.StructField("customer_id", T.StringType())])

DIM_MERCHANT = T.StructType([
    T.StructField("merchant_type", T.StringType()),
    T.StructField("merchant_id", T.IntegerType()),
])

SPIKE_REPORT = T.StructType([
    T.StructField("txn_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("txn_ts", T.TimestampNTZType()),
    T.StructField("prev_amount", AMOUNT_TYPE),
    T.StructField("current_amount", AMOUNT_TYPE),
    T.StructField("increase_factor", FACTOR_TYPE),
])

# Raw CSV header names of the delivery files and the columns they map to.
CSV_COLUMNS = {
    "id_transaccion": "txn_id",
    "id_cliente": "customer_id",
    "fecha_hora": "txn_ts",
    "monto_usd": "amount_usd",
    "tipo_comercio": "merchant_type",
    "estado_transaccion": "status",
}

# Field values read as missing in raw CSV files: the empty field and the
# usual "not available" spellings written by spreadsheet and dataframe tools.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "-NaN",
                  "-nan", "None", "<NA>", "#N/A", "#NA")
