-- Total AuC and distinct canonical accounts on the latest snapshot.
WITH p AS (
  SELECT regexp_replace(account_raw, '^\s+|\s+$', '', 'g') AS t, gross_value FROM positions
  WHERE snapshot_date = (SELECT max(snapshot_date) FROM positions)
    AND asset_class IS NOT NULL AND asset_class <> 'Aluguel de Ações')
SELECT CAST(coalesce(round(sum(gross_value), 2), 0) AS DECIMAL(38,2)) AS auc,
       CAST(count(DISTINCT CASE WHEN regexp_matches(t, '^[0-9]+$')
                  THEN (CASE WHEN ltrim(t, '0') = '' THEN '0' ELSE ltrim(t, '0') END) ELSE t END) AS BIGINT)
         AS active_accounts,
       (SELECT max(snapshot_date) FROM positions) AS snapshot_date
FROM p
