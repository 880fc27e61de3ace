-- Drop items per advisor: big drops (over 100,000) take precedence over moderate ones.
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
p AS (SELECT max(snapshot_date) AS b FROM positions
      WHERE snapshot_date <= CAST((SELECT a FROM d) - INTERVAL 60 DAY AS DATE)),
now AS (SELECT account, round(sum(gross_value), 2) AS auc FROM pos
        WHERE snapshot_date = (SELECT a FROM d) AND asset_class IS NOT NULL AND asset_class <> 'Aluguel de Ações' GROUP BY account),
before AS (SELECT account, round(sum(gross_value), 2) AS prior_auc FROM pos
           WHERE snapshot_date = (SELECT b FROM p) AND asset_class IS NOT NULL AND asset_class <> 'Aluguel de Ações' GROUP BY account),
drops AS (SELECT now.account, upper(regexp_replace(coalesce(adv.advisor, ''), '^\s+|\s+$', '', 'g')) AS advisor, CAST(before.prior_auc - now.auc AS DECIMAL(38,2)) AS dr
          FROM now JOIN before ON before.account = now.account LEFT JOIN adv ON adv.account = now.account
          WHERE now.auc < before.prior_auc),
b AS (SELECT *, CASE WHEN dr > 100000 THEN 'big' WHEN dr > 30000 THEN 'moderate' END AS bucket
      FROM drops WHERE advisor <> ''),
g AS (SELECT advisor, bucket, count(*) AS n, sum(dr) AS total, arg_min(account, (-dr, account)) AS fa, max(dr) AS fv
      FROM b WHERE bucket IS NOT NULL GROUP BY advisor, bucket),
top AS (SELECT * FROM g WHERE bucket = 'big' OR advisor NOT IN (SELECT advisor FROM g WHERE bucket = 'big'))
SELECT advisor, bucket, 'drop' AS kind,
       CASE WHEN bucket = 'big' THEN (CASE WHEN n >= 2 OR fv > 500000 THEN 'high' ELSE 'medium' END)
            ELSE (CASE WHEN n >= 2 THEN 'medium' ELSE 'low' END) END AS level,
       CAST(n AS BIGINT) AS n_accounts, CAST(total AS DECIMAL(38,2)) AS total, fa AS featured_account,
       CAST(fv AS DECIMAL(38,2)) AS featured_value
FROM top
