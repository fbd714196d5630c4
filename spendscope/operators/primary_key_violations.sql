-- Transaction ids on more than one feed row, and the null id (equivalent DuckDB query).
SELECT txn_id, count(*) AS row_count FROM card_txn
GROUP BY txn_id HAVING count(*) > 1 OR txn_id IS NULL
