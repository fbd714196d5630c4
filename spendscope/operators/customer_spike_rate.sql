-- Per customer over stored history merged with the cleaned feed: approved
-- rows, spikes and spikes per approved row (equivalent DuckDB query). Clean
-- rows are the first row per txn_id in (source_file, source_line) order,
-- rejected missing amounts set to 0.00; merchant ids come from the stored
-- dimension, new types numbered after it.
WITH clean AS (
    SELECT source_file, source_line, txn_id, customer_id, txn_ts, merchant_type, status,
           CASE WHEN amount_usd IS NULL AND status = 'rechazada'
                THEN CAST(0 AS DECIMAL(18,2)) ELSE amount_usd END AS amount_usd,
           coalesce(amount_usd > 1500.00 AND merchant_type = 'internacional', false)
               AS is_unusual_amount
    FROM card_txn
    QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY source_file, source_line) = 1
),
new_types AS (
    SELECT merchant_type, min({'f': source_file, 'l': source_line}) AS first_seen
    FROM clean c
    WHERE NOT EXISTS (SELECT 1 FROM prior_merchant_dim d
                      WHERE d.merchant_type IS NOT DISTINCT FROM c.merchant_type)
    GROUP BY merchant_type
),
dim AS (
    SELECT merchant_type, merchant_id FROM prior_merchant_dim
    UNION ALL
    SELECT merchant_type,
           CAST((SELECT coalesce(max(merchant_id), 0) FROM prior_merchant_dim)
                + row_number() OVER (ORDER BY first_seen) AS INTEGER)
    FROM new_types
),
feed_facts AS (
    SELECT c.txn_id, c.customer_id, d.merchant_id, c.txn_ts, c.amount_usd, c.status,
           c.is_unusual_amount
    FROM clean c LEFT JOIN dim d ON c.merchant_type IS NOT DISTINCT FROM d.merchant_type
),
history AS (
    SELECT * FROM feed_facts
    UNION ALL
    SELECT txn_id, customer_id, merchant_id, txn_ts, amount_usd, status, is_unusual_amount
    FROM prior_fact p WHERE NOT EXISTS (SELECT 1 FROM clean c WHERE c.txn_id = p.txn_id)
),
prev AS (
    SELECT customer_id, amount_usd,
           lag(amount_usd) OVER (PARTITION BY customer_id
                                 ORDER BY txn_ts ASC NULLS LAST, txn_id) AS prev_amount
    FROM history
    WHERE status = 'aprobada'
),
per_customer AS (
    SELECT customer_id, count(*) AS approved_count,
           count(*) FILTER (WHERE prev_amount IS NOT NULL AND amount_usd IS NOT NULL
                            AND amount_usd >= 5 * prev_amount) AS spike_count
    FROM prev GROUP BY customer_id
)
SELECT customer_id, approved_count, spike_count, spike_count / approved_count AS spike_rate
FROM per_customer
