-- Files delivered after 23:30 on their business date (equivalent DuckDB query).
SELECT file_name, business_date, delivered_at,
       CAST(floor(epoch(delivered_at - (business_date + INTERVAL 23 HOUR + INTERVAL 30 MINUTE)) / 60) AS BIGINT)
           AS minutes_late
FROM feed_files
WHERE delivered_at > business_date + INTERVAL 23 HOUR + INTERVAL 30 MINUTE
