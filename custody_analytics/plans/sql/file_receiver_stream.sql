-- Files that the application's receiver landed: latest delivery, deliveries and different sources of each.
WITH v AS (SELECT seq, received_at, CAST(payload AS JSON) AS j FROM webhook_deliveries WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'),
u AS (SELECT seq, received_at, coalesce(nullif(json_extract_string(j, '$.url'), ''), nullif(json_extract_string(j, '$.response.url'), '')) AS url FROM v
      WHERE coalesce(json_extract(j, '$.errors')::VARCHAR, 'null') IN ('null', '[]', '{}', '""', '0', 'false')),
f AS (SELECT *, CASE WHEN contains(url, 'account-advisor') THEN 'entradas/' ELSE 'carteira-recomendada/' END AS folder,
             split_part(url, '?', 1) AS source FROM u WHERE url IS NOT NULL)
SELECT folder, regexp_extract(source, '[^/]*$') AS file_name, arg_max(url, (received_at, seq)) AS url, max(received_at) AS received_at,
       arg_max(seq, (received_at, seq)) AS seq, count(*) AS n_deliveries, count(DISTINCT source) AS n_sources
FROM f GROUP BY 1, 2
