-- Stored rows whose stored flag differs from the flag rule (equivalent DuckDB query).
WITH dim AS (SELECT DISTINCT merchant_id, merchant_type FROM prior_merchant_dim)
SELECT f.txn_id, f.merchant_id, f.amount_usd, f.is_unusual_amount AS stored_flag,
       coalesce(f.amount_usd > 1500.00 AND d.merchant_type = 'internacional', false) AS expected_flag
FROM prior_fact f LEFT JOIN dim d USING (merchant_id)
WHERE f.is_unusual_amount <> coalesce(f.amount_usd > 1500.00 AND d.merchant_type = 'internacional', false)
