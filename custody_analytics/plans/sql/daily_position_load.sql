-- Outcome of every landed position response for the load on the newest requested day.
WITH r AS (SELECT *, CASE WHEN regexp_matches(regexp_replace(account_raw, '^\s+|\s+$', '', 'g'), '^[0-9]+$') THEN (CASE WHEN ltrim(regexp_replace(account_raw, '^\s+|\s+$', '', 'g'), '0') = '' THEN '0' ELSE ltrim(regexp_replace(account_raw, '^\s+|\s+$', '', 'g'), '0') END) ELSE regexp_replace(account_raw, '^\s+|\s+$', '', 'g') END AS account FROM landed_responses WHERE endpoint = 'positions'),
s AS (SELECT *, (request_date IN (SELECT DISTINCT snapshot_date FROM positions) OR isodow(request_date) >= 6
                 OR request_date > (SELECT max(request_date) FROM r)) AS skip FROM r),
t AS (SELECT *, max(CASE WHEN NOT skip THEN response_id END) OVER (PARTITION BY account, request_date) AS top,
             CASE WHEN status <> 200 THEN 'status'
                  WHEN NOT (json_valid(body) AND json_type(body) = 'OBJECT') THEN 'invalid_json'
                  WHEN json_extract_string(body, '$.AccountNumber') IS NULL
                       OR regexp_replace(json_extract_string(body, '$.AccountNumber'), '^\s+|\s+$', '', 'g') = '' THEN 'no_account' END AS why
      FROM s)
SELECT response_id, account, request_date,
       CASE WHEN skip THEN 'skipped' WHEN response_id <> top THEN 'superseded' WHEN why IS NOT NULL THEN 'rejected'
            ELSE 'loaded' END AS outcome,
       CASE WHEN NOT skip AND response_id = top THEN why END AS reason
FROM t
