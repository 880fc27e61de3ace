-- Per advisor: accounts on the latest snapshot, their AuC and their twelve-month gross revenue.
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
               upper(regexp_replace(CASE WHEN ov.account_id IS NOT NULL THEN ov.advisor ELSE base.advisor END, '^\s+|\s+$', '', 'g')) AS advisor
        FROM ov FULL OUTER JOIN base ON ov.account_id = base.account_id),
pos AS (SELECT CASE WHEN regexp_matches(regexp_replace(account_raw, '^\s+|\s+$', '', 'g'), '^[0-9]+$') THEN (CASE WHEN ltrim(regexp_replace(account_raw, '^\s+|\s+$', '', 'g'), '0') = '' THEN '0' ELSE ltrim(regexp_replace(account_raw, '^\s+|\s+$', '', 'g'), '0') END) ELSE regexp_replace(account_raw, '^\s+|\s+$', '', 'g') END AS account, * FROM positions),
per AS (SELECT account, sum(gross_value) AS auc FROM pos WHERE snapshot_date = (SELECT a FROM d) AND asset_class IS NOT NULL AND asset_class <> 'Aluguel de Ações'
        GROUP BY account),
rev AS (SELECT CAST(account_id AS VARCHAR) AS account, sum(gross_revenue) AS r FROM revenue
        WHERE reference_date >= CAST((SELECT a FROM d) - INTERVAL 12 MONTH AS DATE) GROUP BY account_id)
SELECT coalesce(adv.advisor, '') AS advisor, CAST(count(*) AS BIGINT) AS accounts,
       CAST(round(sum(per.auc), 2) AS DECIMAL(38,2)) AS auc,
       CAST(coalesce(round(sum(rev.r), 2), 0) AS DECIMAL(38,2)) AS revenue_12m
FROM per LEFT JOIN adv ON adv.account = per.account LEFT JOIN rev ON rev.account = per.account
GROUP BY 1
