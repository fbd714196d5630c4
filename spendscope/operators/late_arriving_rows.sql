-- Feed rows dated before their file's business date (equivalent DuckDB query).
SELECT t.source_file, t.source_line, t.txn_id, t.txn_ts, f.business_date,
       CAST(f.business_date - CAST(t.txn_ts AS DATE) AS INTEGER) AS days_late
FROM card_txn t JOIN feed_files f ON f.file_name = t.source_file
WHERE t.txn_ts IS NOT NULL AND CAST(t.txn_ts AS DATE) < f.business_date
