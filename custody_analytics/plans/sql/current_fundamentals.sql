-- The latest extraction of model-portfolio fundamentals, by portfolio and company.
WITH loaded AS (
WITH latest AS (SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY request_date ORDER BY response_id DESC) AS k FROM landed_responses
    WHERE endpoint = 'fundamentals' AND status = 200 AND json_valid(body) AND json_type(body) = 'ARRAY') WHERE k = 1),
el AS (SELECT request_date, unnest(from_json(body, '["JSON"]')) AS p FROM latest),
it AS (SELECT request_date, p, unnest(from_json(json_extract(p, '$.inAssets'), '["JSON"]')) AS a FROM el
       WHERE json_type(json_extract(p, '$.inAssets')) = 'ARRAY')
SELECT coalesce(nullif(json_extract_string(p, '$.name'), ''), json_extract_string(p, '$.id')) AS portfolio,
       json_extract_string(p, '$.comparativeIndex') AS benchmark,
       TRY_CAST(json_extract_string(p, '$.accumulatedIndex') AS DOUBLE) AS total_index,
       TRY_CAST(json_extract_string(p, '$.accumulatedProfitability') AS DOUBLE) AS total_return,
       json_extract_string(a, '$.asset.company') AS company, json_extract_string(a, '$.asset.sector.name') AS sector,
       TRY_CAST(json_extract_string(a, '$.asset.currentFundamentals.evEbitda') AS DOUBLE) AS ev_ebitda,
       TRY_CAST(json_extract_string(a, '$.asset.currentFundamentals.pl') AS DOUBLE) AS price_earnings,
       TRY_CAST(json_extract_string(a, '$.asset.currentFundamentals.pvp') AS DOUBLE) AS price_book,
       request_date AS extracted_on
FROM it
)
SELECT portfolio, benchmark, total_index, total_return, company, sector, ev_ebitda, price_earnings, price_book
FROM loaded WHERE extracted_on = (SELECT max(extracted_on) FROM loaded) ORDER BY portfolio, company
