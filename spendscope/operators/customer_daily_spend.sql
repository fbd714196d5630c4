-- Per customer and transaction date of the cleaned feed: approved count and
-- total, rejected rows and flagged rows (equivalent DuckDB query).
WITH clean AS (
    SELECT customer_id, txn_ts, status,
           CASE WHEN amount_usd IS NULL AND status = 'rechazada'
                THEN CAST(0 AS DECIMAL(18,2)) ELSE amount_usd END AS amount_usd,
           coalesce(amount_usd > 1500.00 AND merchant_type = 'internacional', false)
               AS is_unusual_amount
    FROM card_txn
    QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY source_file, source_line) = 1
)
SELECT customer_id, CAST(txn_ts AS DATE) AS txn_date,
       count(*) FILTER (WHERE status = 'aprobada') AS approved_count,
       CAST(sum(amount_usd) FILTER (WHERE status = 'aprobada') AS DECIMAL(28,2)) AS approved_amount,
       count(*) FILTER (WHERE status = 'rechazada') AS rejected_count,
       count(*) FILTER (WHERE is_unusual_amount) AS flagged_count
FROM clean
WHERE txn_ts IS NOT NULL
GROUP BY customer_id, CAST(txn_ts AS DATE)
