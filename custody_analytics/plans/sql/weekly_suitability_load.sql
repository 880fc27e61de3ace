-- Suitability rows of the latest accepted response per account and extraction day.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY account_raw, request_date ORDER BY response_id DESC) AS k
  FROM landed_responses WHERE endpoint = 'suitability'),
ok AS (SELECT * FROM r WHERE k = 1 AND status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT')
SELECT account_raw, json_extract_string(body, '$.description') AS profile, json_extract_string(body, '$.code') AS code,
       (CASE WHEN regexp_matches(substr(json_extract_string(body, '$.initDate'), 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(substr(json_extract_string(body, '$.initDate'), 1, 10) AS DATE) END) AS valid_from,
       (CASE WHEN regexp_matches(substr(json_extract_string(body, '$.expirationDate'), 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(substr(json_extract_string(body, '$.expirationDate'), 1, 10) AS DATE) END) AS expires_on,
       request_date AS extracted_on
FROM ok
