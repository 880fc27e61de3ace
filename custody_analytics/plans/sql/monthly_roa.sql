-- Monthly revenue against mean daily AuC with an annualised ROA in percent.
WITH d AS (SELECT max(snapshot_date) AS a, CAST(max(snapshot_date) - INTERVAL 12 MONTH AS DATE) AS lo FROM positions),
rev AS (SELECT CAST(date_trunc('month', reference_date) AS DATE) AS month,
               round(sum(gross_revenue), 2) AS gross_revenue, round(sum(net_revenue), 2) AS net_revenue,
               round(sum(net_commission), 2) AS net_commission, round(sum(net_payout), 2) AS net_payout
        FROM revenue, d WHERE reference_date BETWEEN d.lo AND d.a GROUP BY 1),
daily AS (SELECT snapshot_date, sum(gross_value) AS v FROM positions, d
          WHERE snapshot_date BETWEEN d.lo AND d.a AND asset_class IS NOT NULL AND asset_class <> 'Aluguel de Ações'
          GROUP BY 1),
mon AS (SELECT CAST(date_trunc('month', snapshot_date) AS DATE) AS month, (CAST((CASE WHEN sum(CAST(round(v * 1000000) AS HUGEINT)) >= 0 THEN (2 * sum(CAST(round(v * 1000000) AS HUGEINT)) + count(*) * 10000) // (2 * count(*) * 10000) ELSE -((-2 * sum(CAST(round(v * 1000000) AS HUGEINT)) + count(*) * 10000) // (2 * count(*) * 10000)) END) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2))) AS a FROM daily GROUP BY 1)
SELECT rev.month, CAST(gross_revenue AS DECIMAL(38,2)) AS gross_revenue, CAST(net_revenue AS DECIMAL(38,2)) AS net_revenue,
       CAST(net_commission AS DECIMAL(38,2)) AS net_commission, CAST(net_payout AS DECIMAL(38,2)) AS net_payout,
       CAST(coalesce(round(mon.a, 0), 0) AS DECIMAL(38,0)) AS avg_auc,
       CASE WHEN mon.a > 0 THEN CAST(round(CAST(gross_revenue AS DECIMAL(38,10)) * 1200 / mon.a, 4) AS DOUBLE) END
         AS roa_pct
FROM rev LEFT JOIN mon ON mon.month = rev.month ORDER BY 1
