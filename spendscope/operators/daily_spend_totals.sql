-- Approved spend with subtotals, before and after removing repeated ids.
WITH delivered AS (
    SELECT *, txn_ts::DATE AS txn_date,
           row_number() OVER (PARTITION BY txn_id ORDER BY source_file, source_line) = 1 AS is_clean
    FROM card_txn),
sums AS (
    SELECT CASE grouping(txn_date) * 2 + grouping(merchant_type)
               WHEN 0 THEN 'day_type' WHEN 1 THEN 'day' WHEN 2 THEN 'type' ELSE 'total' END AS level,
           txn_date, merchant_type, count(*) AS delivered_txns, coalesce(sum(amount_usd), 0) AS delivered_usd,
           count(*) FILTER (is_clean) AS clean_txns, coalesce(sum(amount_usd) FILTER (is_clean), 0) AS clean_usd
    FROM delivered WHERE status = 'aprobada'
    GROUP BY GROUPING SETS ((txn_date, merchant_type), (txn_date), (merchant_type), ()))
SELECT level, txn_date, merchant_type, delivered_txns, delivered_usd::DECIMAL(28, 2), clean_txns,
       clean_usd::DECIMAL(28, 2), (delivered_usd - clean_usd)::DECIMAL(28, 2)
FROM sums
