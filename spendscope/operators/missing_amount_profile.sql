-- Missing amounts per status of the deduplicated feed (equivalent DuckDB query).
WITH dedup AS (
    SELECT * FROM card_txn
    QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY source_file, source_line) = 1
)
SELECT status, count(*) AS txn_count,
       count(*) FILTER (WHERE amount_usd IS NULL) AS missing_before,
       count(*) FILTER (WHERE amount_usd IS NULL AND status = 'rechazada') AS imputed,
       count(*) FILTER (WHERE amount_usd IS NULL)
         - count(*) FILTER (WHERE amount_usd IS NULL AND status = 'rechazada') AS missing_after
FROM dedup GROUP BY status
