-- Override table after the logged privileged inserts and deletes, applied in log order.
WITH log AS (SELECT seq, op, actor_uid, actor_role, changed_at, fields FROM change_log
             WHERE entity = 'override' AND actor_role IN ('admin', 'backoffice')),
ins AS (SELECT CAST(json_extract(fields, '$.account_id') AS BIGINT) AS account_id,
               json_extract_string(fields, '$.advisor') AS advisor,
               (CASE WHEN regexp_matches(substr(json_extract_string(fields, '$.valid_from'), 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(substr(json_extract_string(fields, '$.valid_from'), 1, 10) AS DATE) END) AS valid_from,
               (CASE WHEN regexp_matches(substr(json_extract_string(fields, '$.valid_to'), 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(substr(json_extract_string(fields, '$.valid_to'), 1, 10) AS DATE) END) AS valid_to,
               json_extract_string(fields, '$.reason') AS reason, changed_at AS created_at, actor_uid AS created_by, seq
        FROM log WHERE op = 'insert'),
rows AS (SELECT account_id, advisor, valid_from, valid_to, reason, created_at, created_by, NULL::BIGINT AS seq
         FROM advisor_overrides UNION ALL SELECT * FROM ins),
del AS (SELECT CAST(json_extract(fields, '$.account_id') AS BIGINT) AS account_id,
               (CASE WHEN regexp_matches(substr(json_extract_string(fields, '$.valid_from'), 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(substr(json_extract_string(fields, '$.valid_from'), 1, 10) AS DATE) END) AS valid_from, max(seq) AS d
        FROM log WHERE op = 'delete' GROUP BY 1, 2)
SELECT r.account_id, r.advisor, r.valid_from, r.valid_to, r.reason, r.created_at, r.created_by
FROM rows r LEFT JOIN del ON del.account_id = r.account_id AND del.valid_from = r.valid_from
WHERE del.d IS NULL OR (r.seq IS NOT NULL AND r.seq > del.d)
