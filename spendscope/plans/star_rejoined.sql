-- Clean fact rows with their merchant type in place of the surrogate id: what
-- a stored star joined back to its dimensions returns (equivalent DuckDB query).
WITH clean AS (
    SELECT txn_id, customer_id, txn_ts, merchant_type, status,
           CASE WHEN amount_usd IS NULL AND status = 'rechazada'
                THEN CAST(0 AS DECIMAL(18,2)) ELSE amount_usd END AS amount_usd,
           coalesce(amount_usd > 1500.00 AND merchant_type = 'internacional', false)
               AS is_unusual_amount
    FROM card_txn
    QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY source_file, source_line) = 1
)
SELECT txn_id, customer_id, merchant_type, txn_ts, amount_usd, status, is_unusual_amount
FROM clean
