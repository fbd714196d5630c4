-- Raw status values outside the three expected ones (equivalent DuckDB query).
SELECT status, count(*) AS row_count FROM card_txn
WHERE status IS NULL OR status NOT IN ('aprobada', 'rechazada', 'pendiente')
GROUP BY status
