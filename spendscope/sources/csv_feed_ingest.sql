-- Typed rows of raw delivery files that parse completely (equivalent DuckDB
-- query). Columns bind by each file's header name.
WITH parsed AS (
    SELECT file_name, line_no,
           list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
               lambda f: CASE WHEN length(f) >= 2 AND starts_with(f, '"') AND ends_with(f, '"')
                         THEN replace(f[2:length(f) - 1], '""', '"') ELSE f END) AS fields
    FROM feed_lines
),
headers AS (
    SELECT file_name, len(fields) AS width,
           coalesce(list_position(fields, 'id_transaccion'), 0) AS p_id,
           coalesce(list_position(fields, 'id_cliente'), 0) AS p_customer,
           coalesce(list_position(fields, 'fecha_hora'), 0) AS p_time,
           coalesce(list_position(fields, 'monto_usd'), 0) AS p_amount,
           coalesce(list_position(fields, 'tipo_comercio'), 0) AS p_type,
           coalesce(list_position(fields, 'estado_transaccion'), 0) AS p_status
    FROM parsed WHERE line_no = 1
),
missing_tokens(tok) AS (
    VALUES (''), ('NA'), ('N/A'), ('n/a'), ('NULL'), ('null'), ('NaN'), ('nan'), ('-NaN'),
           ('-nan'), ('None'), ('<NA>'), ('#N/A'), ('#NA')
),
cells AS (
    SELECT d.file_name, d.line_no, len(d.fields) AS n_fields, h.width,
           (h.p_id = 0 OR h.p_customer = 0 OR h.p_time = 0 OR h.p_amount = 0
            OR h.p_type = 0 OR h.p_status = 0) AS lacks_column,
           CASE WHEN h.p_id > 0 THEN d.fields[h.p_id] END AS c_id,
           CASE WHEN h.p_customer > 0 THEN d.fields[h.p_customer] END AS c_customer,
           CASE WHEN h.p_time > 0 THEN d.fields[h.p_time] END AS c_time,
           CASE WHEN h.p_amount > 0 THEN d.fields[h.p_amount] END AS c_amount,
           CASE WHEN h.p_type > 0 THEN d.fields[h.p_type] END AS c_type,
           CASE WHEN h.p_status > 0 THEN d.fields[h.p_status] END AS c_status
    FROM parsed d JOIN headers h USING (file_name)
    WHERE d.line_no > 1
),
values_ AS (
    SELECT file_name, line_no, n_fields, width, lacks_column,
           CASE WHEN c_id IN (SELECT tok FROM missing_tokens) THEN NULL ELSE c_id END AS v_id,
           CASE WHEN c_customer IN (SELECT tok FROM missing_tokens) THEN NULL ELSE c_customer END AS v_customer,
           CASE WHEN c_time IN (SELECT tok FROM missing_tokens) THEN NULL ELSE c_time END AS v_time,
           CASE WHEN c_amount IN (SELECT tok FROM missing_tokens) THEN NULL ELSE c_amount END AS v_amount,
           CASE WHEN c_type IN (SELECT tok FROM missing_tokens) THEN NULL ELSE c_type END AS v_type,
           CASE WHEN c_status IN (SELECT tok FROM missing_tokens) THEN NULL ELSE c_status END AS v_status
    FROM cells
),
checked AS (
    SELECT *,
           CASE WHEN regexp_full_match(v_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(v_time, '%Y-%m-%d %H:%M:%S') END AS t,
           CASE WHEN regexp_full_match(v_amount, '-?[0-9]{1,16}([.][0-9]{1,2})?')
                THEN CAST(v_amount AS DECIMAL(18,2)) END AS a
    FROM values_
),
reasons AS (
    SELECT *,
           CASE WHEN lacks_column THEN NULL
                WHEN n_fields <> width THEN 'field_count'
                WHEN v_amount IS NOT NULL AND a IS NULL THEN 'bad_amount'
                WHEN v_time IS NOT NULL AND t IS NULL THEN 'bad_time' END AS reason
    FROM checked
),
rejected AS (
    SELECT h.file_name,
           CASE WHEN h.p_id = 0 OR h.p_customer = 0 OR h.p_time = 0 OR h.p_amount = 0
                     OR h.p_type = 0 OR h.p_status = 0 THEN 1
                ELSE min(r.line_no) FILTER (WHERE r.reason IS NOT NULL) END AS first_bad_line,
           CASE WHEN h.p_id = 0 OR h.p_customer = 0 OR h.p_time = 0 OR h.p_amount = 0
                     OR h.p_type = 0 OR h.p_status = 0 THEN 'missing_column'
                ELSE arg_min(r.reason, r.line_no) FILTER (WHERE r.reason IS NOT NULL) END AS reason
    FROM headers h LEFT JOIN reasons r USING (file_name)
    GROUP BY h.file_name, h.p_id, h.p_customer, h.p_time, h.p_amount, h.p_type, h.p_status
)
SELECT file_name, line_no, v_id AS txn_id, v_customer AS customer_id, t AS txn_ts,
       a AS amount_usd, v_type AS merchant_type, v_status AS status
FROM reasons
WHERE file_name NOT IN (SELECT file_name FROM rejected WHERE reason IS NOT NULL)
