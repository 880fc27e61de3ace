-- The latest extraction of model-portfolio allocations, by portfolio and weight.
WITH loaded AS (
WITH latest AS (SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY request_date ORDER BY response_id DESC) AS k FROM landed_responses
    WHERE endpoint = 'allocations' AND status = 200 AND json_valid(body) AND json_type(body) = 'ARRAY') WHERE k = 1),
el AS (SELECT request_date, unnest(from_json(body, '["JSON"]')) AS p FROM latest),
it AS (SELECT request_date, p, unnest(from_json(json_extract(p, '$.assets'), '["JSON"]')) AS a FROM el
       WHERE json_type(json_extract(p, '$.assets')) = 'ARRAY')
SELECT json_extract_string(p, '$.name') AS portfolio, json_extract_string(p, '$.typeInitial') AS kind,
       (CASE WHEN regexp_matches(substr(json_extract_string(p, '$.validityStart'), 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(substr(json_extract_string(p, '$.validityStart'), 1, 10) AS DATE) END) AS valid_from,
       (CASE WHEN regexp_matches(substr(json_extract_string(p, '$.validityEnd'), 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(substr(json_extract_string(p, '$.validityEnd'), 1, 10) AS DATE) END) AS valid_to,
       TRY_CAST(json_extract_string(p, '$.previousProfitability') AS DOUBLE) AS previous_return,
       TRY_CAST(json_extract_string(p, '$.accumulatedProfitability') AS DOUBLE) AS total_return,
       TRY_CAST(json_extract_string(p, '$.previousIndex') AS DOUBLE) AS previous_index,
       TRY_CAST(json_extract_string(p, '$.accumulatedIndex') AS DOUBLE) AS total_index,
       json_extract_string(a, '$.asset.ticker') AS ticker, json_extract_string(a, '$.asset.company') AS company,
       json_extract_string(a, '$.asset.sector.name') AS sector, TRY_CAST(json_extract_string(a, '$.weight') AS DOUBLE) AS weight,
       request_date AS extracted_on
FROM it
)
SELECT * FROM loaded WHERE extracted_on = (SELECT max(extracted_on) FROM loaded)
ORDER BY portfolio, weight DESC
