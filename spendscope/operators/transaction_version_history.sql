-- Every version of each transaction, with the rows that opened it and the next one.
WITH compared AS (
    SELECT *, row_number() OVER own = 1
              OR customer_id IS DISTINCT FROM lag(customer_id) OVER own OR txn_ts IS DISTINCT FROM lag(txn_ts) OVER own
              OR amount_usd IS DISTINCT FROM lag(amount_usd) OVER own OR status IS DISTINCT FROM lag(status) OVER own
              OR merchant_type IS DISTINCT FROM lag(merchant_type) OVER own AS opens
    FROM card_txn WINDOW own AS (PARTITION BY txn_id ORDER BY source_file, source_line)),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY txn_id ORDER BY source_file, source_line) AS version_no
    FROM compared),
counted AS (
    SELECT *, count(*) OVER (PARTITION BY txn_id, version_no) AS copies FROM numbered)
SELECT txn_id, version_no, customer_id, txn_ts, amount_usd, merchant_type, status, source_file, source_line,
       lead(source_file) OVER next, lead(source_line) OVER next, copies
FROM counted WHERE opens
WINDOW next AS (PARTITION BY txn_id ORDER BY version_no)
