-- AuC and distinct canonical accounts per stored day and class (null class is its own group).
WITH p AS (
  SELECT CASE WHEN regexp_matches(t, '^[0-9]+$') THEN (CASE WHEN ltrim(t, '0') = '' THEN '0' ELSE ltrim(t, '0') END)
              ELSE t END AS account, snapshot_date, asset_class, gross_value
  FROM (SELECT regexp_replace(account_raw, '^\s+|\s+$', '', 'g') AS t, * FROM positions))
SELECT snapshot_date, asset_class, CAST(round(sum(gross_value), 2) AS DECIMAL(38,2)) AS auc,
       CAST(count(DISTINCT account) AS BIGINT) AS accounts
FROM p GROUP BY snapshot_date, asset_class
