-- Stored fact rows whose keys hold, once each, with their flag recomputed.
WITH recomputed AS (
    SELECT DISTINCT txn_id, customer_id, f.merchant_id, txn_ts, amount_usd, status,
           coalesce(amount_usd > 1500.00 AND merchant_type = 'internacional', false) AS is_unusual_amount
    FROM prior_fact f LEFT JOIN prior_merchant_dim d ON d.merchant_id = f.merchant_id)
SELECT * FROM recomputed
WHERE merchant_id IN (SELECT merchant_id FROM prior_merchant_dim)
  AND txn_id IN (SELECT txn_id FROM recomputed GROUP BY txn_id HAVING count(*) = 1)
