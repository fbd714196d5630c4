-- Approved charges that repeat an equal one of the same customer within 10 minutes.
WITH clean AS (
    SELECT * FROM card_txn
    QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY source_file, source_line) = 1),
pairs AS (
    SELECT *, lag(txn_id) OVER charge AS earlier_txn_id, lag(txn_ts) OVER charge AS earlier_ts
    FROM clean
    WHERE status = 'aprobada' AND txn_ts IS NOT NULL AND amount_usd > 0
    WINDOW charge AS (PARTITION BY customer_id, merchant_type, amount_usd ORDER BY txn_ts, txn_id))
SELECT txn_id, earlier_txn_id, customer_id, merchant_type, amount_usd, txn_ts,
       epoch_us(txn_ts - earlier_ts) // 1000000 AS seconds_apart
FROM pairs
WHERE txn_ts - earlier_ts <= INTERVAL 10 MINUTE
