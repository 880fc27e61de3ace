-- Twelve-month revenue lines, newest billing month first, first ten thousand.
SELECT strftime(revenue_date, '%Y-%m-%d') AS revenue_date, CAST(account_id AS VARCHAR) AS account,
       coalesce(client, '') AS client, coalesce(payout_category, '') AS category, coalesce(product, '') AS product,
       coalesce(asset, '') AS asset, coalesce(revenue_type, '') AS revenue_type,
       CAST(round(coalesce(gross_revenue, 0), 4) AS DECIMAL(38,4)) AS gross_revenue,
       CAST(round(coalesce(net_revenue, 0), 4) AS DECIMAL(38,4)) AS net_revenue,
       CAST(round(coalesce(gross_commission, 0), 4) AS DECIMAL(38,4)) AS gross_commission,
       CAST(round(coalesce(payout_rate, 0), 4) AS DECIMAL(38,4)) AS payout_rate,
       CAST(round(coalesce(net_commission, 0), 4) AS DECIMAL(38,4)) AS net_commission,
       CAST(round(coalesce(net_payout, 0), 4) AS DECIMAL(38,4)) AS net_payout
FROM revenue WHERE reference_date >= CAST((SELECT max(snapshot_date) FROM positions) - INTERVAL 12 MONTH AS DATE)
ORDER BY reference_date DESC, coalesce(client, '') ASC, account_id NULLS FIRST, revenue_date NULLS FIRST,
         product NULLS FIRST, asset NULLS FIRST, revenue_type NULLS FIRST, gross_revenue NULLS FIRST,
         net_revenue NULLS FIRST, gross_commission NULLS FIRST, payout_rate NULLS FIRST, net_commission NULLS FIRST,
         net_payout NULLS FIRST
LIMIT 10000
