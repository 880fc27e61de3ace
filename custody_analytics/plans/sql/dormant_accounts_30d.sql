-- Funded accounts (AuC above 1,000) with no revenue billed for over thirty days.
WITH d AS (SELECT max(snapshot_date) AS a FROM positions),
names AS (SELECT CAST(account_id AS VARCHAR) AS account, max(client) AS client FROM revenue
          WHERE client IS NOT NULL AND regexp_replace(client, '^\s+|\s+$', '', 'g') <> '' GROUP BY account_id),
base AS (SELECT account_id, min(advisor) AS advisor FROM advisor_base
         WHERE month = (SELECT max(month) FROM advisor_base) GROUP BY account_id),
ov AS (SELECT account_id, advisor FROM (
         SELECT account_id, advisor, row_number() OVER (PARTITION BY account_id
           ORDER BY valid_from DESC, created_at DESC, advisor ASC) AS r
         FROM advisor_overrides WHERE valid_from <= (SELECT a FROM d) AND (valid_to IS NULL OR valid_to >= (SELECT a FROM d)))
       WHERE r = 1),
adv AS (SELECT CAST(coalesce(ov.account_id, base.account_id) AS VARCHAR) AS account,
               upper(regexp_replace(CASE WHEN ov.account_id IS NOT NULL THEN ov.advisor ELSE base.advisor END,
                                    '^\s+|\s+$', '', 'g')) AS advisor
        FROM ov FULL OUTER JOIN base ON ov.account_id = base.account_id),
pos AS (SELECT CASE WHEN regexp_matches(t, '^[0-9]+$') THEN (CASE WHEN ltrim(t, '0') = '' THEN '0' ELSE ltrim(t, '0') END)
                    ELSE t END AS account, *
        FROM (SELECT regexp_replace(account_raw, '^\s+|\s+$', '', 'g') AS t, * FROM positions)),
funded AS (SELECT account, CAST(round(sum(gross_value), 2) AS DECIMAL(38,2)) AS auc FROM pos
           WHERE snapshot_date = (SELECT a FROM d) AND asset_class IS NOT NULL AND asset_class <> 'Aluguel de Ações'
           GROUP BY account),
last_rev AS (SELECT CAST(account_id AS VARCHAR) AS account, max(reference_date) AS last_revenue_date
             FROM revenue GROUP BY account_id),
x AS (SELECT funded.account, funded.auc, last_rev.last_revenue_date FROM funded
      LEFT JOIN last_rev ON last_rev.account = funded.account
      WHERE funded.auc > 1000 AND (last_rev.last_revenue_date IS NULL
            OR last_rev.last_revenue_date < CAST((SELECT a FROM d) - INTERVAL 30 DAY AS DATE)))
SELECT x.account, coalesce(names.client, '') AS client, coalesce(adv.advisor, '') AS advisor, x.auc,
       x.last_revenue_date,
       CAST((SELECT a FROM d) - coalesce(x.last_revenue_date, DATE '2020-01-01') AS INTEGER) AS days_dormant
FROM x LEFT JOIN names ON names.account = x.account LEFT JOIN adv ON adv.account = x.account
