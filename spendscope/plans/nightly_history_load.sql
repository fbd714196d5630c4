-- Spikes among the rows of "accepted" (typed rows of good delivery files) in the merged history.
SELECT txn_id, customer_id, txn_ts, prev_amount, amount_usd AS current_amount,
       CASE WHEN prev_amount <> 0 THEN (
           sign(amount_usd) * sign(prev_amount)
           * ((abs(amount_usd) * 100)::HUGEINT * 200 + (abs(prev_amount) * 100)::HUGEINT)
           // (2 * (abs(prev_amount) * 100)::HUGEINT))::DECIMAL(38, 2) / 100 END::DECIMAL(21, 2) AS increase_factor
FROM (
    SELECT *, lag(amount_usd) OVER (
        PARTITION BY customer_id ORDER BY txn_ts NULLS LAST, txn_id, amount_usd NULLS LAST) AS prev_amount
    FROM (
        SELECT txn_id, customer_id, txn_ts, amount_usd, status, true AS loaded
        FROM accepted WHERE txn_id IS NOT NULL AND customer_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY file_name, line_no) = 1
        UNION ALL
        SELECT txn_id, customer_id, txn_ts, amount_usd, status, false
        FROM prior_fact
        WHERE txn_id NOT IN (SELECT txn_id FROM accepted WHERE txn_id IS NOT NULL AND customer_id IS NOT NULL))
    WHERE status = 'aprobada')
WHERE loaded AND amount_usd >= 5 * prev_amount
