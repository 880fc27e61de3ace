-- Valid tickets with their latest status set by a privileged user, newest first.
WITH t AS (SELECT * FROM change_log WHERE entity = 'ticket'),
c AS (SELECT record_key, arg_min(fields, seq) AS f, arg_min(actor_uid, seq) AS owner_uid, arg_min(changed_at, seq) AS created_at
      FROM t WHERE op = 'create' AND json_extract_string(fields, '$.kind') IN ('Melhoria', 'Bug', 'Dúvida')
        AND json_extract_string(fields, '$.priority') IN ('Baixa', 'Média', 'Alta') GROUP BY record_key),
s AS (SELECT record_key, arg_max(json_extract_string(fields, '$.status'), seq) AS status FROM t
      WHERE op = 'set_status' AND actor_role IN ('admin', 'backoffice')
        AND json_extract_string(fields, '$.status') IN ('Aberto', 'Em análise', 'Concluído') GROUP BY record_key)
SELECT c.record_key AS ticket_id, regexp_replace(json_extract_string(f, '$.title'), '^\s+|\s+$', '', 'g') AS title,
       json_extract_string(f, '$.kind') AS kind, json_extract_string(f, '$.priority') AS priority,
       regexp_replace(json_extract_string(f, '$.description'), '^\s+|\s+$', '', 'g') AS description, coalesce(s.status, 'Aberto') AS status,
       c.owner_uid, c.created_at
FROM c LEFT JOIN s ON s.record_key = c.record_key ORDER BY c.created_at DESC
