-- Fact table of the star built from the cleaned feed (equivalent DuckDB query);
-- (source_file, source_line) order, rejected missing amounts set to 0.00.
WITH clean AS (
    SELECT source_file, source_line, txn_id, customer_id, txn_ts, merchant_type, status,
           CASE WHEN amount_usd IS NULL AND status = 'rechazada'
                THEN CAST(0 AS DECIMAL(18,2)) ELSE amount_usd END AS amount_usd,
           coalesce(amount_usd > 1500.00 AND merchant_type = 'internacional', false)
               AS is_unusual_amount
    FROM card_txn
    QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY source_file, source_line) = 1
),
dim AS (
    SELECT merchant_type,
           CAST(row_number() OVER (ORDER BY min({'f': source_file, 'l': source_line})) AS INTEGER)
               AS merchant_id
    FROM clean GROUP BY merchant_type
)
SELECT c.txn_id, c.customer_id, d.merchant_id, c.txn_ts, c.amount_usd, c.status, c.is_unusual_amount
FROM clean c LEFT JOIN dim d ON c.merchant_type IS NOT DISTINCT FROM d.merchant_type
