-- Spend-spike report over the cleaned feed, in DuckDB SQL.
-- The factor is rounded half away from zero with exact integer arithmetic
-- on cents, because DuckDB divides decimals in floating point.
WITH clean AS (
    SELECT txn_id, customer_id, txn_ts, status,
           CASE WHEN amount_usd IS NULL AND status = 'rechazada'
                THEN CAST(0 AS DECIMAL(18,2)) ELSE amount_usd END AS amount_usd
    FROM card_txn
    QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY source_file, source_line) = 1
),
prev AS (
    SELECT txn_id, customer_id, txn_ts, amount_usd,
           lag(amount_usd) OVER (PARTITION BY customer_id
                                 ORDER BY txn_ts ASC NULLS LAST, txn_id) AS prev_amount
    FROM clean
    WHERE status = 'aprobada'
),
cents AS (
    SELECT *, CAST(amount_usd * 100 AS HUGEINT) * 100 AS num,
              CAST(prev_amount * 100 AS HUGEINT) AS den
    FROM prev
    WHERE prev_amount IS NOT NULL AND amount_usd IS NOT NULL
      AND amount_usd >= 5 * prev_amount
)
SELECT txn_id, customer_id, txn_ts, prev_amount, amount_usd AS current_amount,
       CAST(CAST(sign(num) * sign(den) * ((2 * abs(num) + abs(den)) // NULLIF(2 * abs(den), 0))
                 AS DECIMAL(21,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(21,2)) AS increase_factor
FROM cents
ORDER BY customer_id, txn_ts ASC NULLS LAST, txn_id
