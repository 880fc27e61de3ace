-- The hundred advisor and client-name groups with the largest twelve-month payout.
WITH lines AS (SELECT * FROM revenue WHERE reference_date >= CAST((SELECT max(snapshot_date) FROM positions) - INTERVAL 12 MONTH AS DATE))
SELECT coalesce(upper(advisor), '') AS advisor, client,
       CAST(round(sum(gross_revenue), 2) AS DECIMAL(38,2)) AS gross_revenue,
       CAST(round(sum(net_revenue), 2) AS DECIMAL(38,2)) AS net_revenue,
       CAST(round(sum(gross_commission), 2) AS DECIMAL(38,2)) AS gross_commission,
       CAST(round(sum(net_commission), 2) AS DECIMAL(38,2)) AS net_commission,
       CAST(round(sum(net_payout), 2) AS DECIMAL(38,2)) AS net_payout
FROM lines WHERE client IS NOT NULL AND client <> '' GROUP BY 1, 2
ORDER BY net_payout DESC, advisor, client LIMIT 100
