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
prev AS (
    SELECT txn_id, customer_id, txn_ts, amount_usd,
           lag(amount_usd) OVER w AS prev_amount,
           lag(txn_id) OVER w AS prev_txn_id,
           lag(txn_ts) OVER w AS prev_txn_ts,
           CAST(amount_usd * 100 AS HUGEINT) * 100 AS num,
           CAST(lag(amount_usd) OVER w * 100 AS HUGEINT) AS den
    FROM clean
    WHERE status = 'aprobada'
    WINDOW w AS (PARTITION BY customer_id ORDER BY txn_ts ASC NULLS LAST, txn_id)
)
SELECT customer_id, count(*) AS spike_count, max(CAST(CAST(sign(num) * sign(den) * ((2 * abs(num) + abs(den)) // NULLIF(2 * abs(den), 0))
                 AS DECIMAL(21,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(21,2))) AS max_factor,
       min(txn_ts) AS first_spike_ts
FROM prev
WHERE prev_amount IS NOT NULL AND amount_usd IS NOT NULL AND amount_usd >= 5 * prev_amount
GROUP BY customer_id
