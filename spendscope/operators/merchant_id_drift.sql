-- Equivalent DuckDB query; clean rows are the first row per txn_id in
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
fresh AS (
    SELECT merchant_type,
           CAST(row_number() OVER (ORDER BY min({'f': source_file, 'l': source_line})) AS INTEGER) AS fresh_id
    FROM clean GROUP BY merchant_type
)
SELECT CASE WHEN s.merchant_id IS NOT NULL THEN s.merchant_type ELSE f.merchant_type END AS merchant_type,
       s.merchant_id AS stored_id, f.fresh_id
FROM prior_merchant_dim s FULL OUTER JOIN fresh f
  ON s.merchant_type IS NOT DISTINCT FROM f.merchant_type
WHERE s.merchant_id IS DISTINCT FROM f.fresh_id
