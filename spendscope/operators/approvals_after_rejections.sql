-- Approved rows right after three or more rejected attempts of the last 60 minutes.
WITH clean AS (
    SELECT * FROM card_txn
    QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY source_file, source_line) = 1),
numbered AS (
    SELECT *, row_number() OVER own AS place
    FROM clean WHERE txn_ts IS NOT NULL
    WINDOW own AS (PARTITION BY customer_id ORDER BY txn_ts, txn_id)),
ended AS (
    SELECT *, coalesce(max(CASE WHEN status IS DISTINCT FROM 'rechazada' THEN place END) OVER (
        PARTITION BY customer_id ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS after_place
    FROM numbered)
SELECT a.txn_id, a.customer_id, a.txn_ts, a.amount_usd, count(*) AS rejected_attempts, min(r.txn_ts) AS first_attempt_ts
FROM ended a
JOIN ended r ON r.customer_id = a.customer_id AND r.place > a.after_place AND r.place < a.place
            AND a.txn_ts - r.txn_ts <= INTERVAL 60 MINUTE
WHERE a.status = 'aprobada'
GROUP BY ALL
HAVING count(*) >= 3
