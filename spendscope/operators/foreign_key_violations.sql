-- Stored fact rows whose customer or merchant id has no dimension row (equivalent DuckDB query).
SELECT DISTINCT txn_id, customer_id, merchant_id, 'customer' AS violation
FROM prior_fact f
WHERE customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM prior_customer_dim d WHERE d.customer_id = f.customer_id)
UNION
SELECT DISTINCT txn_id, customer_id, merchant_id, 'merchant' AS violation
FROM prior_fact f
WHERE merchant_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM prior_merchant_dim d WHERE d.merchant_id = f.merchant_id)
