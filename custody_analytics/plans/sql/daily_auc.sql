-- Daily office AuC over the twelve-month history period.
WITH d AS (SELECT max(snapshot_date) AS a FROM positions)
SELECT snapshot_date AS day, CAST(round(sum(gross_value), 2) AS DECIMAL(38,2)) AS auc
FROM positions, d
WHERE snapshot_date BETWEEN CAST(d.a - INTERVAL 12 MONTH AS DATE) AND d.a
  AND asset_class IS NOT NULL AND asset_class <> 'Aluguel de Ações'
GROUP BY 1 ORDER BY 1
