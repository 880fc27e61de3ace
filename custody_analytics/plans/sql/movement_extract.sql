-- Account, operation list and truncated raw text of every movement delivery.
WITH valid AS (SELECT seq, received_at, payload FROM webhook_deliveries
          WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'),
u AS (SELECT *, (CASE WHEN coalesce(CASE json_type(payload, '$.url') WHEN 'NULL' THEN false WHEN 'VARCHAR' THEN length(json_extract_string(payload, '$.url')) > 0 WHEN 'BOOLEAN' THEN json_extract_string(payload, '$.url') = 'true' WHEN 'ARRAY' THEN json_array_length(payload, '$.url') > 0 WHEN 'OBJECT' THEN len(json_keys(json_extract(payload, '$.url'))) > 0 ELSE TRY_CAST(json_extract_string(payload, '$.url') AS DOUBLE) <> 0 END, false) THEN json_extract_string(payload, '$.url') WHEN coalesce(CASE json_type(payload, '$.response.url') WHEN 'NULL' THEN false WHEN 'VARCHAR' THEN length(json_extract_string(payload, '$.response.url')) > 0 WHEN 'BOOLEAN' THEN json_extract_string(payload, '$.response.url') = 'true' WHEN 'ARRAY' THEN json_array_length(payload, '$.response.url') > 0 WHEN 'OBJECT' THEN len(json_keys(json_extract(payload, '$.response.url'))) > 0 ELSE TRY_CAST(json_extract_string(payload, '$.response.url') AS DOUBLE) <> 0 END, false) THEN json_extract_string(payload, '$.response.url') END) AS url, json_keys(payload) AS k FROM valid),
kinds AS (SELECT *, CASE WHEN coalesce(CASE json_type(payload, '$.errors') WHEN 'NULL' THEN false WHEN 'VARCHAR' THEN length(json_extract_string(payload, '$.errors')) > 0 WHEN 'BOOLEAN' THEN json_extract_string(payload, '$.errors') = 'true' WHEN 'ARRAY' THEN json_array_length(payload, '$.errors') > 0 WHEN 'OBJECT' THEN len(json_keys(json_extract(payload, '$.errors'))) > 0 ELSE TRY_CAST(json_extract_string(payload, '$.errors') AS DOUBLE) <> 0 END, false) THEN 'error'
                  WHEN (list_has_any(k, ['operations', 'items', 'data']) AND (url IS NULL OR contains(url, 'operation-history')))
                       OR (list_has_any(k, ['accountNumber', 'account', 'conta']) AND url IS NULL) THEN 'movement'
                  WHEN url IS NOT NULL THEN 'file' ELSE 'ignored' END AS kind FROM u),
m AS (SELECT seq, received_at, coalesce((CASE WHEN coalesce(CASE json_type(payload, '$.accountNumber') WHEN 'NULL' THEN false WHEN 'VARCHAR' THEN length(json_extract_string(payload, '$.accountNumber')) > 0 WHEN 'BOOLEAN' THEN json_extract_string(payload, '$.accountNumber') = 'true' WHEN 'ARRAY' THEN json_array_length(payload, '$.accountNumber') > 0 WHEN 'OBJECT' THEN len(json_keys(json_extract(payload, '$.accountNumber'))) > 0 ELSE TRY_CAST(json_extract_string(payload, '$.accountNumber') AS DOUBLE) <> 0 END, false) THEN json_extract_string(payload, '$.accountNumber') WHEN coalesce(CASE json_type(payload, '$.account') WHEN 'NULL' THEN false WHEN 'VARCHAR' THEN length(json_extract_string(payload, '$.account')) > 0 WHEN 'BOOLEAN' THEN json_extract_string(payload, '$.account') = 'true' WHEN 'ARRAY' THEN json_array_length(payload, '$.account') > 0 WHEN 'OBJECT' THEN len(json_keys(json_extract(payload, '$.account'))) > 0 ELSE TRY_CAST(json_extract_string(payload, '$.account') AS DOUBLE) <> 0 END, false) THEN json_extract_string(payload, '$.account') WHEN coalesce(CASE json_type(payload, '$.conta') WHEN 'NULL' THEN false WHEN 'VARCHAR' THEN length(json_extract_string(payload, '$.conta')) > 0 WHEN 'BOOLEAN' THEN json_extract_string(payload, '$.conta') = 'true' WHEN 'ARRAY' THEN json_array_length(payload, '$.conta') > 0 WHEN 'OBJECT' THEN len(json_keys(json_extract(payload, '$.conta'))) > 0 ELSE TRY_CAST(json_extract_string(payload, '$.conta') AS DOUBLE) <> 0 END, false) THEN json_extract_string(payload, '$.conta') WHEN coalesce(CASE json_type(payload, '$.response.accountNumber') WHEN 'NULL' THEN false WHEN 'VARCHAR' THEN length(json_extract_string(payload, '$.response.accountNumber')) > 0 WHEN 'BOOLEAN' THEN json_extract_string(payload, '$.response.accountNumber') = 'true' WHEN 'ARRAY' THEN json_array_length(payload, '$.response.accountNumber') > 0 WHEN 'OBJECT' THEN len(json_keys(json_extract(payload, '$.response.accountNumber'))) > 0 ELSE TRY_CAST(json_extract_string(payload, '$.response.accountNumber') AS DOUBLE) <> 0 END, false) THEN json_extract_string(payload, '$.response.accountNumber') END), 'desconhecida') AS account,
             coalesce(CAST((CASE WHEN coalesce(CASE json_type(payload, '$.operations') WHEN 'NULL' THEN false WHEN 'VARCHAR' THEN length(json_extract_string(payload, '$.operations')) > 0 WHEN 'BOOLEAN' THEN json_extract_string(payload, '$.operations') = 'true' WHEN 'ARRAY' THEN json_array_length(payload, '$.operations') > 0 WHEN 'OBJECT' THEN len(json_keys(json_extract(payload, '$.operations'))) > 0 ELSE TRY_CAST(json_extract_string(payload, '$.operations') AS DOUBLE) <> 0 END, false) THEN json_extract(payload, '$.operations') WHEN coalesce(CASE json_type(payload, '$.data') WHEN 'NULL' THEN false WHEN 'VARCHAR' THEN length(json_extract_string(payload, '$.data')) > 0 WHEN 'BOOLEAN' THEN json_extract_string(payload, '$.data') = 'true' WHEN 'ARRAY' THEN json_array_length(payload, '$.data') > 0 WHEN 'OBJECT' THEN len(json_keys(json_extract(payload, '$.data'))) > 0 ELSE TRY_CAST(json_extract_string(payload, '$.data') AS DOUBLE) <> 0 END, false) THEN json_extract(payload, '$.data') WHEN coalesce(CASE json_type(payload, '$.items') WHEN 'NULL' THEN false WHEN 'VARCHAR' THEN length(json_extract_string(payload, '$.items')) > 0 WHEN 'BOOLEAN' THEN json_extract_string(payload, '$.items') = 'true' WHEN 'ARRAY' THEN json_array_length(payload, '$.items') > 0 WHEN 'OBJECT' THEN len(json_keys(json_extract(payload, '$.items'))) > 0 ELSE TRY_CAST(json_extract_string(payload, '$.items') AS DOUBLE) <> 0 END, false) THEN json_extract(payload, '$.items') WHEN coalesce(CASE json_type(payload, '$.response.operations') WHEN 'NULL' THEN false WHEN 'VARCHAR' THEN length(json_extract_string(payload, '$.response.operations')) > 0 WHEN 'BOOLEAN' THEN json_extract_string(payload, '$.response.operations') = 'true' WHEN 'ARRAY' THEN json_array_length(payload, '$.response.operations') > 0 WHEN 'OBJECT' THEN len(json_keys(json_extract(payload, '$.response.operations'))) > 0 ELSE TRY_CAST(json_extract_string(payload, '$.response.operations') AS DOUBLE) <> 0 END, false) THEN json_extract(payload, '$.response.operations') END) AS VARCHAR), '[]') AS operations, payload FROM kinds WHERE kind = 'movement')
SELECT seq, received_at, account, CAST(json(operations) AS VARCHAR) AS operations,
       CAST(json_array_length(operations) AS INTEGER) AS n_operations, substr(payload, 1, 65000) AS raw
FROM m
