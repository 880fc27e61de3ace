-- History headline over the twelve-month period: last AuC, its change, accounts opened, last ROA, net revenue.
WITH d AS (SELECT max(snapshot_date) AS a, CAST(max(snapshot_date) - INTERVAL 12 MONTH AS DATE) AS lo FROM positions),
daily AS (SELECT snapshot_date AS day, round(sum(gross_value), 2) AS auc FROM positions, d
          WHERE snapshot_date BETWEEN d.lo AND d.a AND asset_class IS NOT NULL AND asset_class <> 'Aluguel de Ações' GROUP BY 1),
opened AS (SELECT count(*) AS n FROM first_seen, d WHERE first_seen_date BETWEEN d.lo AND d.a),
rev AS (SELECT CAST(date_trunc('month', reference_date) AS DATE) AS month, round(sum(gross_revenue), 2) AS g,
               round(sum(net_revenue), 2) AS nr
        FROM revenue, d WHERE reference_date BETWEEN d.lo AND d.a GROUP BY 1),
dd AS (SELECT snapshot_date, sum(gross_value) AS v FROM positions, d
       WHERE snapshot_date BETWEEN d.lo AND d.a AND asset_class IS NOT NULL AND asset_class <> 'Aluguel de Ações' GROUP BY 1),
mon AS (SELECT CAST(date_trunc('month', snapshot_date) AS DATE) AS month, (CAST((CASE WHEN sum(CAST(round(v * 1000000) AS HUGEINT)) >= 0 THEN (2 * sum(CAST(round(v * 1000000) AS HUGEINT)) + count(*) * 10000) // (2 * count(*) * 10000) ELSE -((-2 * sum(CAST(round(v * 1000000) AS HUGEINT)) + count(*) * 10000) // (2 * count(*) * 10000)) END) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2))) AS a FROM dd GROUP BY 1),
roa AS (SELECT rev.month, rev.nr, CASE WHEN mon.a > 0 THEN CAST(round(CAST(rev.g AS DECIMAL(38,10)) * 1200 / mon.a, 4) AS DOUBLE) END AS r
        FROM rev LEFT JOIN mon ON mon.month = rev.month)
SELECT CAST(coalesce((SELECT auc FROM daily ORDER BY day DESC LIMIT 1), 0) AS DECIMAL(38,2)) AS auc,
       CAST(CASE WHEN (SELECT count(*) FROM daily) >= 2
                 THEN (SELECT auc FROM daily ORDER BY day DESC LIMIT 1) - (SELECT auc FROM daily ORDER BY day LIMIT 1)
                 ELSE 0 END AS DECIMAL(38,2)) AS auc_delta,
       CAST((SELECT n FROM opened) AS BIGINT) AS opened,
       (SELECT r FROM roa ORDER BY month DESC LIMIT 1) AS roa_pct,
       CAST(coalesce((SELECT sum(nr) FROM roa), 0) AS DECIMAL(38,2)) AS net_revenue
