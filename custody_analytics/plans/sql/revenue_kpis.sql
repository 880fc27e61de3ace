-- Twelve-month commission, net commission, payout and office revenue (one row).
WITH lines AS (SELECT * FROM revenue WHERE reference_date >= CAST((SELECT max(snapshot_date) FROM positions) - INTERVAL 12 MONTH AS DATE))
SELECT CAST(round(sum(gross_commission), 2) AS DECIMAL(38,2)) AS gross_commission,
       CAST(round(sum(net_commission), 2) AS DECIMAL(38,2)) AS net_commission,
       CAST(round(sum(net_payout), 2) AS DECIMAL(38,2)) AS net_payout,
       CAST(round(sum(net_commission) - sum(net_payout), 2) AS DECIMAL(38,2)) AS office_revenue
FROM lines
