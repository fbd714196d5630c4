-- Per business date, an independent spend-spike report over that date's
-- announced files (equivalent DuckDB query).
WITH dated AS (
    SELECT t.*, f.business_date
    FROM card_txn t JOIN feed_files f ON f.file_name = t.source_file
),
clean AS (
    SELECT business_date, txn_id, customer_id, txn_ts, status,
           CASE WHEN amount_usd IS NULL AND status = 'rechazada'
                THEN CAST(0 AS DECIMAL(18,2)) ELSE amount_usd END AS amount_usd
    FROM dated
    QUALIFY row_number() OVER (PARTITION BY business_date, txn_id
                               ORDER BY source_file, source_line) = 1
),
prev AS (
    SELECT business_date, txn_id, customer_id, txn_ts, amount_usd,
           lag(amount_usd) OVER w AS prev_amount,
           CAST(amount_usd * 100 AS HUGEINT) * 100 AS num,
           CAST(lag(amount_usd) OVER w * 100 AS HUGEINT) AS den
    FROM clean
    WHERE status = 'aprobada'
    WINDOW w AS (PARTITION BY business_date, customer_id ORDER BY txn_ts ASC NULLS LAST, txn_id)
)
SELECT business_date, txn_id, customer_id, txn_ts, prev_amount, amount_usd AS current_amount,
       CAST(CAST(sign(num) * sign(den) * ((2 * abs(num) + abs(den)) // NULLIF(2 * abs(den), 0))
                 AS DECIMAL(21,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(21,2)) AS increase_factor
FROM prev
WHERE prev_amount IS NOT NULL AND amount_usd IS NOT NULL AND amount_usd >= 5 * prev_amount
