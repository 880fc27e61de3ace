-- Twelve-month monthly revenue per advisor as written.
WITH lines AS (SELECT * FROM revenue WHERE reference_date >= CAST((SELECT max(snapshot_date) FROM positions) - INTERVAL 12 MONTH AS DATE))
SELECT upper(advisor) AS advisor, CAST(date_trunc('month', reference_date) AS DATE) AS month,
       strftime(CAST(date_trunc('month', reference_date) AS DATE), '%b/%y') AS label,
       CAST(round(sum(gross_commission), 2) AS DECIMAL(38,2)) AS gross_commission,
       CAST(round(sum(net_commission), 2) AS DECIMAL(38,2)) AS net_commission,
       CAST(round(sum(net_payout), 2) AS DECIMAL(38,2)) AS net_payout,
       CAST(round(sum(net_commission) - sum(net_payout), 2) AS DECIMAL(38,2)) AS office_revenue
FROM lines WHERE advisor IS NOT NULL GROUP BY 1, 2, 3 ORDER BY 1, 2
