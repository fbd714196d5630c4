-- Rejected rows with a missing amount get 0.00 (equivalent DuckDB query).
SELECT txn_id, status,
       CASE WHEN amount_usd IS NULL AND status = 'rechazada'
            THEN CAST(0 AS DECIMAL(18,2)) ELSE amount_usd END AS amount_usd,
       (amount_usd IS NULL AND status IS NOT DISTINCT FROM 'rechazada') AS imputed
FROM card_txn
QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY source_file, source_line) = 1
