-- Manually registered products with a privileged creation after their last deletion, with cleaned fields.
WITH m AS (SELECT * FROM change_log WHERE entity = 'manual_product' AND actor_role IN ('admin', 'backoffice')),
d AS (SELECT record_key, max(seq) AS d FROM m WHERE op = 'delete' GROUP BY record_key),
live AS (SELECT arg_min(m, m.seq) AS r FROM m LEFT JOIN d ON d.record_key = m.record_key
         WHERE m.op = 'create' AND (d.d IS NULL OR m.seq > d.d) GROUP BY m.record_key)
SELECT record_key AS product_id, nullif(json_extract_string(fields, '$.name'), '') AS name, nullif(json_extract_string(fields, '$.kind'), '') AS kind, nullif(json_extract_string(fields, '$.issuer'), '') AS issuer,
       nullif(json_extract_string(fields, '$.yield_text'), '') AS yield_text, nullif(json_extract_string(fields, '$.rate_index'), '') AS rate_index,
       TRY_CAST(replace(json_extract_string(fields, '$.minimum'), ',', '.') AS DECIMAL(20,6)) AS minimum,
       nullif(json_extract_string(fields, '$.liquidity'), '') AS liquidity,
       CASE WHEN regexp_matches(regexp_replace(json_extract_string(fields, '$.term_months'), '^\s+|\s+$', '', 'g'), '^[0-9]+$')
            THEN TRY_CAST(regexp_replace(json_extract_string(fields, '$.term_months'), '^\s+|\s+$', '', 'g') AS INTEGER) END AS term_months,
       (CASE WHEN regexp_matches(substr(json_extract_string(fields, '$.maturity_date'), 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(substr(json_extract_string(fields, '$.maturity_date'), 1, 10) AS DATE) END) AS maturity_date,
       nullif(json_extract_string(fields, '$.risk'), '') AS risk, nullif(json_extract_string(fields, '$.description'), '') AS description, nullif(json_extract_string(fields, '$.link'), '') AS link,
       actor_uid AS created_by, changed_at AS created_at
FROM (SELECT unnest(r) FROM live) ORDER BY product_id
