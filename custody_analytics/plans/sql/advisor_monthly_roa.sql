-- Per advisor and month: line revenue against the mean daily AuC of the accounts mapped to the advisor today.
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
lo AS (SELECT CAST((SELECT a FROM d) - INTERVAL 12 MONTH AS DATE) AS l),
rev AS (SELECT upper(regexp_replace(advisor, '^\s+|\s+$', '', 'g')) AS advisor, CAST(date_trunc('month', reference_date) AS DATE) AS month,
               round(sum(gross_revenue), 2) AS g
        FROM revenue WHERE reference_date BETWEEN (SELECT l FROM lo) AND (SELECT a FROM d)
          AND advisor IS NOT NULL AND regexp_replace(advisor, '^\s+|\s+$', '', 'g') <> '' GROUP BY 1, 2),
acct_day AS (SELECT account, snapshot_date, sum(gross_value) AS v FROM pos
             WHERE snapshot_date BETWEEN (SELECT l FROM lo) AND (SELECT a FROM d) AND asset_class IS NOT NULL AND asset_class <> 'Aluguel de Ações' GROUP BY 1, 2),
adv_day AS (SELECT adv.advisor, snapshot_date, sum(v) AS v FROM acct_day JOIN adv ON adv.account = acct_day.account
            WHERE adv.advisor IS NOT NULL AND adv.advisor <> '' GROUP BY 1, 2),
mon AS (SELECT advisor, CAST(date_trunc('month', snapshot_date) AS DATE) AS month, (CAST((CASE WHEN sum(CAST(round(v * 1000000) AS HUGEINT)) >= 0 THEN (2 * sum(CAST(round(v * 1000000) AS HUGEINT)) + count(*) * 10000) // (2 * count(*) * 10000) ELSE -((-2 * sum(CAST(round(v * 1000000) AS HUGEINT)) + count(*) * 10000) // (2 * count(*) * 10000)) END) AS DECIMAL(38,0)) * CAST(0.01 AS DECIMAL(3,2))) AS a FROM adv_day GROUP BY 1, 2)
SELECT rev.advisor, rev.month, CAST(rev.g AS DECIMAL(38,2)) AS gross_revenue,
       CAST(coalesce(mon.a, 0) AS DECIMAL(38,2)) AS avg_auc,
       CASE WHEN mon.a > 0 THEN CAST(round(CAST(rev.g AS DECIMAL(38,10)) * 1200 / mon.a, 4) AS DOUBLE) END AS roa_pct
FROM rev LEFT JOIN mon ON mon.advisor = rev.advisor AND mon.month = rev.month ORDER BY 1, 2
