-- First row per transaction id in delivery order (equivalent DuckDB query).
SELECT source_file, source_line, txn_id, customer_id, txn_ts, amount_usd, merchant_type, status
FROM card_txn
QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY source_file, source_line) = 1
