-- Monthly revenue of the client with the most lines (trimmed name, exact match).
WITH who AS (
  SELECT c FROM (SELECT regexp_replace(client, '^\s+|\s+$', '', 'g') AS c, count(*) AS n FROM revenue
                 WHERE client IS NOT NULL AND client <> '' GROUP BY 1) ORDER BY n DESC, c LIMIT 1),
lines AS (SELECT * FROM revenue
          WHERE reference_date >= CAST((SELECT max(snapshot_date) FROM positions) - INTERVAL 12 MONTH AS DATE)
            AND regexp_replace(client, '^\s+|\s+$', '', 'g') = (SELECT c FROM who))
SELECT CAST(date_trunc('month', reference_date) AS DATE) AS month,
       strftime(CAST(date_trunc('month', reference_date) AS DATE), '%b/%y') AS label,
       CAST(round(sum(gross_commission), 2) AS DECIMAL(38,2)) AS gross_commission,
       CAST(round(sum(net_commission), 2) AS DECIMAL(38,2)) AS net_commission,
       CAST(round(sum(net_payout), 2) AS DECIMAL(38,2)) AS net_payout,
       CAST(round(sum(net_commission) - sum(net_payout), 2) AS DECIMAL(38,2)) AS office_revenue
FROM lines GROUP BY 1, 2 ORDER BY 1
