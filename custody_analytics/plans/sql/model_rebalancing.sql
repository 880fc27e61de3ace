-- What each account trades to match the recommended portfolio that its stocks overlap most.
WITH latest AS (SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY request_date ORDER BY response_id DESC) AS k FROM landed_responses
    WHERE endpoint = 'allocations' AND status = 200 AND json_valid(body) AND json_type(body) = 'ARRAY') WHERE k = 1),
portfolios AS (SELECT request_date, unnest(from_json(body, '["JSON"]')) AS p FROM latest),
loaded AS (SELECT request_date, p, unnest(from_json(json_extract(p, '$.assets'), '["JSON"]')) AS a FROM portfolios
           WHERE json_type(json_extract(p, '$.assets')) = 'ARRAY'),
weights AS (
  SELECT json_extract_string(p, '$.name') AS portfolio,
         upper(regexp_replace(json_extract_string(a, '$.asset.ticker'), '^\s+|\s+$', '', 'g')) AS ticker,
         sum(TRY_CAST(json_extract_string(a, '$.weight') AS DOUBLE)) AS weight
  FROM loaded WHERE request_date = (SELECT max(request_date) FROM loaded) GROUP BY 1, 2),
models AS (
  SELECT portfolio, ticker, weight / sum(weight) OVER (PARTITION BY portfolio) AS share FROM weights
  WHERE weight > 0 AND ticker <> '' AND regexp_replace(portfolio, '\s', '', 'g') <> ''),
stocks AS (
  SELECT regexp_replace(account_raw, '^\s+|\s+$', '', 'g') AS t, upper(regexp_replace(ticker, '^\s+|\s+$', '', 'g')) AS ticker, gross_value
  FROM positions WHERE snapshot_date = (SELECT max(snapshot_date) FROM positions) AND asset_class = 'Ação'),
added AS (
  SELECT CASE WHEN NOT regexp_matches(t, '^[0-9]+$') THEN t WHEN ltrim(t, '0') = '' THEN '0' ELSE ltrim(t, '0') END AS account,
         ticker, CAST(sum(gross_value) AS DOUBLE) AS value
  FROM stocks WHERE ticker <> '' GROUP BY 1, 2),
held AS (SELECT *, sum(value) OVER (PARTITION BY account) AS total FROM added WHERE value > 0),
shared AS (
  SELECT account, portfolio, total, round(sum(least(value / total, share)), 9) AS overlap FROM held JOIN models USING (ticker) GROUP BY ALL),
closest AS (SELECT * FROM shared WHERE overlap > 0 QUALIFY row_number() OVER (PARTITION BY account ORDER BY overlap DESC, portfolio) = 1),
targets AS (SELECT account, ticker, total * share AS target FROM closest JOIN models USING (portfolio))
SELECT account, portfolio, ticker, round(coalesce(value, 0), 6) AS value, round(coalesce(target, 0), 6) AS target,
       round(coalesce(target, 0) - coalesce(value, 0), 6) AS trade
FROM held FULL JOIN targets USING (account, ticker) JOIN closest USING (account)
