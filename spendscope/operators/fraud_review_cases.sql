-- Cases of a customer's alerts that follow each other within 24 hours.
WITH clean AS (
    SELECT * FROM card_txn
    QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY source_file, source_line) = 1),
timeline AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY txn_ts, txn_id) AS place
    FROM clean WHERE txn_ts IS NOT NULL),
ended AS (
    SELECT *, coalesce(max(CASE WHEN status IS DISTINCT FROM 'rechazada' THEN place END) OVER (
        PARTITION BY customer_id ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS after_place
    FROM timeline),
signals AS (
    SELECT txn_id, 'unusual' AS signal FROM clean WHERE amount_usd > 1500.00 AND merchant_type = 'internacional'
    UNION ALL
    SELECT txn_id, 'spike' FROM (
        SELECT txn_id, amount_usd, lag(amount_usd) OVER (
            PARTITION BY customer_id ORDER BY txn_ts NULLS LAST, txn_id) AS prev_amount
        FROM clean WHERE status = 'aprobada')
    WHERE amount_usd >= 5 * prev_amount
    UNION ALL
    SELECT txn_id, 'double' FROM (
        SELECT txn_id, txn_ts, lag(txn_ts) OVER (
            PARTITION BY customer_id, merchant_type, amount_usd ORDER BY txn_ts, txn_id) AS earlier_ts
        FROM clean WHERE status = 'aprobada' AND txn_ts IS NOT NULL AND amount_usd > 0)
    WHERE txn_ts - earlier_ts <= INTERVAL 10 MINUTE
    UNION ALL
    SELECT a.txn_id, 'rejections'
    FROM ended a
    JOIN ended r ON r.customer_id = a.customer_id AND r.place > a.after_place AND r.place < a.place
                AND a.txn_ts - r.txn_ts <= INTERVAL 60 MINUTE
    WHERE a.status = 'aprobada'
    GROUP BY a.txn_id HAVING count(*) >= 3),
alerts AS (
    SELECT c.txn_id, c.customer_id, c.txn_ts, c.amount_usd, list(signal) AS found,
           coalesce(c.txn_ts - lag(c.txn_ts) OVER own > INTERVAL 24 HOUR, true) AS opens
    FROM clean c JOIN signals USING (txn_id)
    GROUP BY c.txn_id, c.customer_id, c.txn_ts, c.amount_usd
    WINDOW own AS (PARTITION BY c.customer_id, c.txn_ts IS NULL ORDER BY c.txn_ts, c.txn_id)),
cases AS (
    SELECT *, CASE WHEN txn_ts IS NULL THEN 0 ELSE count(*) FILTER (opens) OVER (
        PARTITION BY customer_id, txn_ts IS NULL ORDER BY txn_ts, txn_id) END AS case_no
    FROM alerts)
SELECT customer_id, min(txn_ts) AS first_ts, max(txn_ts) AS last_ts, count(*) AS alerts,
       count(*) FILTER (list_contains(found, 'unusual')) AS unusual_amounts,
       count(*) FILTER (list_contains(found, 'spike')) AS spikes,
       count(*) FILTER (list_contains(found, 'double')) AS double_charges,
       count(*) FILTER (list_contains(found, 'rejections')) AS after_rejections,
       coalesce(sum(amount_usd), 0)::DECIMAL(28, 2) AS alert_usd
FROM cases
GROUP BY customer_id, case_no
