-- Spend-spike report over the stored fact rows as stored (equivalent DuckDB query).
WITH history AS (SELECT * FROM prior_fact),
prev AS (
    SELECT txn_id, customer_id, txn_ts, amount_usd,
           lag(amount_usd) OVER w AS prev_amount,
           CAST(amount_usd * 100 AS HUGEINT) * 100 AS num,
           CAST(lag(amount_usd) OVER w * 100 AS HUGEINT) AS den
    FROM history
    WHERE status = 'aprobada'
    WINDOW w AS (PARTITION BY customer_id ORDER BY txn_ts ASC NULLS LAST, txn_id)
)
SELECT txn_id, customer_id, txn_ts, prev_amount, amount_usd AS current_amount,
       CAST(CAST(sign(num) * sign(den) * ((2 * abs(num) + abs(den)) // NULLIF(2 * abs(den), 0))
                 AS DECIMAL(21,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(21,2)) AS increase_factor
FROM prev
WHERE prev_amount IS NOT NULL AND amount_usd IS NOT NULL AND amount_usd >= 5 * prev_amount
ORDER BY customer_id, txn_ts ASC NULLS LAST, txn_id
