-- Position of every feed row in (source_file, source_line) order (equivalent DuckDB query).
SELECT source_file, source_line, txn_id,
       row_number() OVER (ORDER BY source_file, source_line) AS source_rank
FROM card_txn
