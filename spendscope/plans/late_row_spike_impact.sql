-- Spikes that only one of the two sets of daily reports holds.
WITH dated AS (
    SELECT t.*, f.business_date FROM card_txn t JOIN feed_files f ON f.file_name = t.source_file),
views AS (
    SELECT *, 'disappears' AS change, business_date AS report_date FROM dated
    UNION ALL
    SELECT *, 'appears', CASE WHEN txn_ts::DATE < business_date THEN txn_ts::DATE ELSE business_date END FROM dated),
kept AS (
    SELECT * FROM views
    QUALIFY row_number() OVER (PARTITION BY change, report_date, txn_id ORDER BY source_file, source_line) = 1),
compared AS (
    SELECT *, lag(amount_usd) OVER (PARTITION BY change, report_date, customer_id
                                    ORDER BY txn_ts NULLS LAST, txn_id) AS prev_amount
    FROM kept WHERE status = 'aprobada')
SELECT report_date, txn_id, change, customer_id, txn_ts, prev_amount, amount_usd AS current_amount
FROM compared
WHERE amount_usd >= 5 * prev_amount
QUALIFY count(*) OVER (PARTITION BY report_date, txn_id) = 1
