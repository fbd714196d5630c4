-- Raw merchant types other than domestic and international (equivalent DuckDB query).
SELECT merchant_type, CAST(length(merchant_type) AS INTEGER) AS value_length, count(*) AS row_count
FROM card_txn
WHERE merchant_type IS NULL OR merchant_type NOT IN ('nacional', 'internacional')
GROUP BY merchant_type
