-- Per transaction date of the cleaned feed: rows, flagged rows and the sum of
-- approved amounts (equivalent DuckDB query).
WITH clean AS (
    SELECT txn_ts, status, merchant_type,
           CASE WHEN amount_usd IS NULL AND status = 'rechazada'
                THEN CAST(0 AS DECIMAL(18,2)) ELSE amount_usd END AS amount_usd
    FROM card_txn
    QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY source_file, source_line) = 1
)
SELECT CAST(txn_ts AS DATE) AS txn_date, count(*) AS txn_count,
       count(*) FILTER (WHERE amount_usd > 1500.00 AND merchant_type = 'internacional') AS flagged_count,
       CAST(sum(amount_usd) FILTER (WHERE status = 'aprobada') AS DECIMAL(28,2)) AS approved_amount
FROM clean
WHERE txn_ts IS NOT NULL
GROUP BY CAST(txn_ts AS DATE)
