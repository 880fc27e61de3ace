-- Twelve-month commission and payout per payout category (null as Outros).
WITH lines AS (SELECT * FROM revenue WHERE reference_date >= CAST((SELECT max(snapshot_date) FROM positions) - INTERVAL 12 MONTH AS DATE))
SELECT coalesce(payout_category, 'Outros') AS payout_category,
       CAST(round(sum(gross_commission), 2) AS DECIMAL(38,2)) AS gross_commission,
       CAST(round(sum(net_commission), 2) AS DECIMAL(38,2)) AS net_commission,
       CAST(round(sum(net_payout), 2) AS DECIMAL(38,2)) AS net_payout
FROM lines GROUP BY 1 ORDER BY net_payout DESC
