-- Twelve-month revenue per billing month of the advisor with the most lines.
WITH lines AS (SELECT * FROM revenue WHERE reference_date >= CAST((SELECT max(snapshot_date) FROM positions) - INTERVAL 12 MONTH AS DATE)
    AND upper(regexp_replace(advisor, '^\s+|\s+$', '', 'g')) = (
      SELECT upper(regexp_replace(advisor, '^\s+|\s+$', '', 'g')) AS who FROM revenue
      WHERE regexp_replace(advisor, '^\s+|\s+$', '', 'g') <> '' GROUP BY who ORDER BY count(*) DESC, who LIMIT 1))
SELECT CAST(date_trunc('month', reference_date) AS DATE) AS month,
       strftime(CAST(date_trunc('month', reference_date) AS DATE), '%b/%y') AS label,
       CAST(round(sum(gross_commission), 2) AS DECIMAL(38,2)) AS gross_commission,
       CAST(round(sum(net_commission), 2) AS DECIMAL(38,2)) AS net_commission,
       CAST(round(sum(net_payout), 2) AS DECIMAL(38,2)) AS net_payout,
       CAST(round(sum(net_commission) - sum(net_payout), 2) AS DECIMAL(38,2)) AS office_revenue
FROM lines GROUP BY 1, 2 ORDER BY 1
