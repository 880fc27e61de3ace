-- The twenty biggest revenue sources of the twelve-month history period.
WITH d AS (SELECT max(snapshot_date) AS a FROM positions),
lines AS (
  SELECT regexp_replace(category, '^\s+|\s+$', '', 'g') AS category,
         coalesce(nullif(regexp_replace(product, '^\s+|\s+$', '', 'g'), ''), '—') AS product, account_id,
         coalesce(nullif(regexp_replace(client, '^\s+|\s+$', '', 'g'), ''), '—') AS client,
         coalesce(upper(regexp_replace(advisor, '^\s+|\s+$', '', 'g')), '') AS advisor,
         gross_revenue, net_revenue, net_commission, net_payout
  FROM revenue, d WHERE reference_date BETWEEN CAST(d.a - INTERVAL 12 MONTH AS DATE) AND d.a)
SELECT category, product, account_id, client, advisor,
       CAST(round(sum(gross_revenue), 2) AS DECIMAL(38,2)) AS gross_revenue,
       CAST(round(sum(net_revenue), 2) AS DECIMAL(38,2)) AS net_revenue,
       CAST(round(sum(net_commission), 2) AS DECIMAL(38,2)) AS net_commission,
       CAST(round(sum(net_payout), 2) AS DECIMAL(38,2)) AS net_payout
FROM lines WHERE category IS NOT NULL AND category <> ''
GROUP BY 1, 2, 3, 4, 5
ORDER BY gross_revenue DESC, category, product, account_id, client, advisor LIMIT 20
