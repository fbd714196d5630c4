-- Copies, versions and files of each repeated transaction id (equivalent DuckDB query).
SELECT txn_id, count(*) AS copies,
       count(DISTINCT {'c': customer_id, 't': txn_ts, 'a': amount_usd, 'm': merchant_type, 's': status})
           AS versions,
       count(DISTINCT source_file) AS files
FROM card_txn GROUP BY txn_id HAVING count(*) > 1
