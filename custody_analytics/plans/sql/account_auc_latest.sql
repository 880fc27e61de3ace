-- Assets under custody per canonical account on the latest snapshot, stock lending and null classes excluded.
WITH p AS (
  SELECT regexp_replace(account_raw, '^\s+|\s+$', '', 'g') AS t, gross_value, snapshot_date FROM positions
  WHERE snapshot_date = (SELECT max(snapshot_date) FROM positions)
    AND asset_class IS NOT NULL AND asset_class <> 'Aluguel de Ações')
SELECT CASE WHEN regexp_matches(t, '^[0-9]+$') THEN (CASE WHEN ltrim(t, '0') = '' THEN '0' ELSE ltrim(t, '0') END)
            ELSE t END AS account,
       CAST(round(sum(gross_value), 2) AS DECIMAL(38,2)) AS auc, max(snapshot_date) AS snapshot_date
FROM p GROUP BY 1
