-- Twelve-month revenue per payout category of the client with the most lines.
WITH who AS (
  SELECT c FROM (SELECT regexp_replace(client, '^\s+|\s+$', '', 'g') AS c, count(*) AS n FROM revenue
                 WHERE client IS NOT NULL AND client <> '' GROUP BY 1) ORDER BY n DESC, c LIMIT 1)
SELECT coalesce(payout_category, 'Outros') AS payout_category,
       CAST(round(sum(gross_commission), 2) AS DECIMAL(38,2)) AS gross_commission,
       CAST(round(sum(net_commission), 2) AS DECIMAL(38,2)) AS net_commission,
       CAST(round(sum(net_payout), 2) AS DECIMAL(38,2)) AS net_payout
FROM revenue
WHERE reference_date >= CAST((SELECT max(snapshot_date) FROM positions) - INTERVAL 12 MONTH AS DATE)
  AND regexp_replace(client, '^\s+|\s+$', '', 'g') = (SELECT c FROM who)
GROUP BY 1 ORDER BY net_payout DESC
