-- Dormancy items per advisor: a long (60+ days) and a short (30-59 days) bucket.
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
funded AS (SELECT account, round(sum(gross_value), 2) AS auc FROM pos
           WHERE snapshot_date = (SELECT a FROM d) AND asset_class IS NOT NULL AND asset_class <> 'Aluguel de Ações' GROUP BY account),
last_rev AS (SELECT CAST(account_id AS VARCHAR) AS account, max(reference_date) AS l FROM revenue GROUP BY account_id),
dorm AS (SELECT funded.account, upper(regexp_replace(coalesce(adv.advisor, ''), '^\s+|\s+$', '', 'g')) AS advisor,
                CAST((SELECT a FROM d) - coalesce(last_rev.l, DATE '2020-01-01') AS INTEGER) AS days_dormant
         FROM funded LEFT JOIN last_rev ON last_rev.account = funded.account LEFT JOIN adv ON adv.account = funded.account
         WHERE funded.auc > 1000 AND (last_rev.l IS NULL OR last_rev.l < CAST((SELECT a FROM d) - INTERVAL 30 DAY AS DATE))),
b AS (SELECT *, CASE WHEN days_dormant >= 60 THEN 'long' WHEN days_dormant >= 30 THEN 'short' END AS bucket
      FROM dorm WHERE advisor <> '')
SELECT advisor, bucket, 'dormancy' AS kind,
       CASE WHEN bucket = 'long' THEN (CASE WHEN count(*) >= 3 THEN 'high' ELSE 'medium' END)
            ELSE (CASE WHEN count(*) >= 3 THEN 'medium' ELSE 'low' END) END AS level,
       CAST(count(*) AS BIGINT) AS n_accounts, arg_min(account, (-days_dormant, account)) AS featured_account,
       CAST(max(days_dormant) AS INTEGER) AS featured_days
FROM b WHERE bucket IS NOT NULL GROUP BY advisor, bucket
