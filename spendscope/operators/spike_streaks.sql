-- Spend spikes within 7 days of the same customer's previous spike
-- (equivalent DuckDB query).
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
spikes AS (
    SELECT txn_id, customer_id, txn_ts FROM prev
    WHERE prev_amount IS NOT NULL AND amount_usd IS NOT NULL AND amount_usd >= 5 * prev_amount
),
chained AS (
    SELECT txn_id, customer_id, txn_ts,
           lag(txn_id) OVER w AS prev_spike_txn_id,
           lag(txn_ts) OVER w AS prev_spike_txn_ts
    FROM spikes
    WINDOW w AS (PARTITION BY customer_id ORDER BY txn_ts ASC NULLS LAST, txn_id)
)
SELECT txn_id, customer_id, txn_ts, prev_spike_txn_id, prev_spike_txn_ts,
       date_diff('second', prev_spike_txn_ts, txn_ts) AS seconds_since_prev
FROM chained
WHERE txn_ts IS NOT NULL AND prev_spike_txn_ts IS NOT NULL
  AND txn_ts <= prev_spike_txn_ts + INTERVAL 7 DAY
