-- Current value, distinct accounts and holdings per trimmed issuer on the latest snapshot.
WITH p AS (
  SELECT CASE WHEN regexp_matches(t, '^[0-9]+$') THEN (CASE WHEN ltrim(t, '0') = '' THEN '0' ELSE ltrim(t, '0') END)
              ELSE t END AS account, regexp_replace(issuer, '^\s+|\s+$', '', 'g') AS issuer, gross_value, net_value
  FROM (SELECT regexp_replace(account_raw, '^\s+|\s+$', '', 'g') AS t, * FROM positions)
  WHERE snapshot_date = (SELECT max(snapshot_date) FROM positions)
    AND asset_class IS NOT NULL AND asset_class <> 'Aluguel de Ações')
SELECT issuer, CAST(round(sum(gross_value), 2) AS DECIMAL(38,2)) AS gross_value,
       CAST(round(sum(net_value), 2) AS DECIMAL(38,2)) AS net_value,
       CAST(count(DISTINCT account) AS BIGINT) AS accounts, CAST(count(*) AS BIGINT) AS holdings
FROM p WHERE issuer IS NOT NULL AND issuer <> '' GROUP BY issuer
