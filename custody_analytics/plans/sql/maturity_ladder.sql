-- Value maturing per month and class over the twelve months after the report date (latest snapshot).
WITH d AS (SELECT max(snapshot_date) AS a FROM positions),
p AS (
  SELECT CASE WHEN regexp_matches(t, '^[0-9]+$') THEN (CASE WHEN ltrim(t, '0') = '' THEN '0' ELSE ltrim(t, '0') END)
              ELSE t END AS account, *
  FROM (SELECT regexp_replace(account_raw, '^\s+|\s+$', '', 'g') AS t, * FROM positions))
SELECT CAST(date_trunc('month', maturity_date) AS DATE) AS month, asset_class,
       CAST(round(sum(gross_value), 2) AS DECIMAL(38,2)) AS value, CAST(count(*) AS BIGINT) AS holdings,
       CAST(count(DISTINCT account) AS BIGINT) AS accounts
FROM p, d
WHERE snapshot_date = d.a AND maturity_date BETWEEN d.a AND CAST(d.a + INTERVAL 12 MONTH AS DATE)
  AND asset_class IS NOT NULL AND asset_class NOT IN ('Ação', 'Caixa', 'Aluguel de Ações', 'Derivativo')
GROUP BY 1, 2 ORDER BY 1, 2
