-- Landing folder and file name of every file notice.
WITH valid AS (SELECT seq, received_at, payload FROM webhook_deliveries
          WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'),
u AS (SELECT *, (CASE WHEN coalesce(CASE json_type(payload, '$.url') WHEN 'NULL' THEN false WHEN 'VARCHAR' THEN length(json_extract_string(payload, '$.url')) > 0 WHEN 'BOOLEAN' THEN json_extract_string(payload, '$.url') = 'true' WHEN 'ARRAY' THEN json_array_length(payload, '$.url') > 0 WHEN 'OBJECT' THEN len(json_keys(json_extract(payload, '$.url'))) > 0 ELSE TRY_CAST(json_extract_string(payload, '$.url') AS DOUBLE) <> 0 END, false) THEN json_extract_string(payload, '$.url') WHEN coalesce(CASE json_type(payload, '$.response.url') WHEN 'NULL' THEN false WHEN 'VARCHAR' THEN length(json_extract_string(payload, '$.response.url')) > 0 WHEN 'BOOLEAN' THEN json_extract_string(payload, '$.response.url') = 'true' WHEN 'ARRAY' THEN json_array_length(payload, '$.response.url') > 0 WHEN 'OBJECT' THEN len(json_keys(json_extract(payload, '$.response.url'))) > 0 ELSE TRY_CAST(json_extract_string(payload, '$.response.url') AS DOUBLE) <> 0 END, false) THEN json_extract_string(payload, '$.response.url') END) AS url, json_keys(payload) AS k FROM valid),
kinds AS (SELECT *, CASE WHEN coalesce(CASE json_type(payload, '$.errors') WHEN 'NULL' THEN false WHEN 'VARCHAR' THEN length(json_extract_string(payload, '$.errors')) > 0 WHEN 'BOOLEAN' THEN json_extract_string(payload, '$.errors') = 'true' WHEN 'ARRAY' THEN json_array_length(payload, '$.errors') > 0 WHEN 'OBJECT' THEN len(json_keys(json_extract(payload, '$.errors'))) > 0 ELSE TRY_CAST(json_extract_string(payload, '$.errors') AS DOUBLE) <> 0 END, false) THEN 'error'
                  WHEN (list_has_any(k, ['operations', 'items', 'data']) AND (url IS NULL OR contains(url, 'operation-history')))
                       OR (list_has_any(k, ['accountNumber', 'account', 'conta']) AND url IS NULL) THEN 'movement'
                  WHEN url IS NOT NULL THEN 'file' ELSE 'ignored' END AS kind FROM u)
SELECT seq, CASE WHEN contains(url, 'account-advisor') THEN 'entradas/'
                 WHEN contains(url, 'partner-report') THEN 'carteira-recomendada/' ELSE 'webhooks-raw/' END AS folder,
       string_split(string_split(url, '?')[1], '/')[-1] AS file_name, url
FROM kinds WHERE kind = 'file'
