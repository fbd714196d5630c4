-- Announced delivery files against arrived lines (equivalent DuckDB query).
WITH arrived AS (SELECT source_file AS file_name, count(*) AS actual_rows
                 FROM card_txn GROUP BY source_file)
SELECT coalesce(f.file_name, a.file_name) AS file_name, f.business_date, f.declared_rows,
       coalesce(a.actual_rows, 0) AS actual_rows,
       CASE WHEN f.file_name IS NOT NULL AND coalesce(a.actual_rows, 0) = 0 THEN 'missing'
            WHEN f.file_name IS NULL THEN 'unannounced'
            WHEN f.declared_rows <> coalesce(a.actual_rows, 0) THEN 'count_mismatch'
            ELSE 'ok' END AS outcome
FROM feed_files f FULL OUTER JOIN arrived a ON f.file_name = a.file_name
