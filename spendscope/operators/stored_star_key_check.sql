-- Repeated or null primary keys of the stored star tables (equivalent DuckDB query).
SELECT 'prior_fact' AS table_name, txn_id AS key_value, count(*) AS row_count
FROM prior_fact GROUP BY txn_id HAVING count(*) > 1 OR txn_id IS NULL
UNION ALL
SELECT 'prior_customer_dim', customer_id, count(*)
FROM prior_customer_dim GROUP BY customer_id HAVING count(*) > 1 OR customer_id IS NULL
UNION ALL
SELECT 'prior_merchant_dim', CAST(merchant_id AS VARCHAR), count(*)
FROM prior_merchant_dim GROUP BY merchant_id HAVING count(*) > 1 OR merchant_id IS NULL
