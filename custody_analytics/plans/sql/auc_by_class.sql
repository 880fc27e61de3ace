-- Office AuC per class on the latest snapshot: sums of per-account values already rounded to cents.
WITH p AS (
  SELECT CASE WHEN regexp_matches(t, '^[0-9]+$') THEN (CASE WHEN ltrim(t, '0') = '' THEN '0' ELSE ltrim(t, '0') END)
              ELSE t END AS account, asset_class, gross_value
  FROM (SELECT regexp_replace(account_raw, '^\s+|\s+$', '', 'g') AS t, * FROM positions)
  WHERE snapshot_date = (SELECT max(snapshot_date) FROM positions)
    AND asset_class IS NOT NULL AND asset_class <> 'Aluguel de Ações'),
per AS (SELECT account, asset_class, round(sum(gross_value), 2) AS auc FROM p GROUP BY account, asset_class)
SELECT coalesce(nullif(asset_class, ''), 'Outros') AS asset_class, CAST(sum(auc) AS DECIMAL(38,2)) AS auc
FROM per GROUP BY 1 ORDER BY auc DESC
