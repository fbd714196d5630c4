-- Data quality per delivery file (equivalent DuckDB query).
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY source_file, source_line) AS rn
    FROM card_txn
)
SELECT source_file, count(*) AS rows,
       count(*) FILTER (WHERE rn > 1) AS repeat_rows,
       count(*) FILTER (WHERE amount_usd IS NULL) AS missing_amounts,
       count(*) FILTER (WHERE amount_usd > 1500.00 AND merchant_type = 'internacional') AS flagged,
       count(*) FILTER (WHERE CAST(txn_ts AS DATE)
                              < strptime(substr(source_file, strpos(source_file, 'txn_') + 4, 8), '%Y%m%d')::DATE)
           AS late_rows
FROM ranked GROUP BY source_file
