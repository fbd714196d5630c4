-- Per re-sent transaction id: copies and which fields differ between the
-- copies, null counting as a value (equivalent DuckDB query).
SELECT txn_id, count(*) AS copies,
       count(DISTINCT {'v': customer_id}) > 1 AS customer_id_differs,
       count(DISTINCT {'v': txn_ts}) > 1 AS txn_ts_differs,
       count(DISTINCT {'v': amount_usd}) > 1 AS amount_usd_differs,
       count(DISTINCT {'v': merchant_type}) > 1 AS merchant_type_differs,
       count(DISTINCT {'v': status}) > 1 AS status_differs
FROM card_txn
GROUP BY txn_id
HAVING count(*) > 1
