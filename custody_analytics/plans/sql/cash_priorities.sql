-- One idle-cash item per advisor, levelled by the advisor's total cash.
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
cash_rows AS (SELECT x.account, upper(regexp_replace(coalesce(adv.advisor, ''), '^\s+|\s+$', '', 'g')) AS advisor, x.cash FROM (
      SELECT account, CAST(round(sum(gross_value), 2) AS DECIMAL(38,2)) AS cash FROM pos
      WHERE snapshot_date = (SELECT a FROM d) AND asset_class = 'Caixa' GROUP BY account) x LEFT JOIN adv ON adv.account = x.account
      WHERE x.cash >= 5000)
SELECT advisor, 'cash' AS kind,
       CASE WHEN sum(cash) >= 200000 THEN 'high' WHEN sum(cash) >= 50000 THEN 'medium' ELSE 'low' END AS level,
       CAST(count(*) AS BIGINT) AS n_accounts, CAST(sum(cash) AS DECIMAL(38,2)) AS total,
       arg_min(account, (-cash, account)) AS featured_account, CAST(max(cash) AS DECIMAL(38,2)) AS featured_value
FROM cash_rows WHERE advisor <> '' GROUP BY advisor
