-- Ids first delivered pending and later re-sent approved (equivalent DuckDB query).
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY txn_id ORDER BY source_file, source_line) AS rn
    FROM card_txn
),
firsts AS (SELECT txn_id, source_file AS first_file FROM ranked
           WHERE rn = 1 AND status = 'pendiente'),
approvals AS (
    SELECT txn_id, source_file AS approved_file
    FROM ranked WHERE rn > 1 AND status = 'aprobada'
    QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY source_file, source_line) = 1
)
SELECT f.txn_id, f.first_file, a.approved_file FROM firsts f JOIN approvals a USING (txn_id)
