-- Every advisor's priority items ranked by level, then rule order, then bucket order.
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
      WHERE x.cash >= 5000),
mat AS (SELECT x.account, upper(regexp_replace(coalesce(adv.advisor, ''), '^\s+|\s+$', '', 'g')) AS advisor, x.value,
             CAST(x.maturity_date - (SELECT a FROM d) AS INTEGER) AS days_left FROM (
      SELECT account, asset_class, name, maturity_date, CAST(round(sum(gross_value), 2) AS DECIMAL(38,2)) AS value
      FROM pos WHERE snapshot_date = (SELECT a FROM d)
        AND maturity_date BETWEEN (SELECT a FROM d) AND CAST((SELECT a FROM d) + INTERVAL 30 DAY AS DATE)
        AND asset_class IS NOT NULL AND asset_class NOT IN ('Ação', 'Caixa', 'Aluguel de Ações', 'Derivativo')
      GROUP BY account, asset_class, name, maturity_date) x LEFT JOIN adv ON adv.account = x.account),
funded AS (SELECT account, round(sum(gross_value), 2) AS auc FROM pos
           WHERE snapshot_date = (SELECT a FROM d) AND asset_class IS NOT NULL AND asset_class <> 'Aluguel de Ações' GROUP BY account),
last_rev AS (SELECT CAST(account_id AS VARCHAR) AS account, max(reference_date) AS l FROM revenue GROUP BY account_id),
dorm AS (SELECT funded.account, upper(regexp_replace(coalesce(adv.advisor, ''), '^\s+|\s+$', '', 'g')) AS advisor,
                CAST((SELECT a FROM d) - coalesce(last_rev.l, DATE '2020-01-01') AS INTEGER) AS days_dormant
         FROM funded LEFT JOIN last_rev ON last_rev.account = funded.account LEFT JOIN adv ON adv.account = funded.account
         WHERE funded.auc > 1000 AND (last_rev.l IS NULL OR last_rev.l < CAST((SELECT a FROM d) - INTERVAL 30 DAY AS DATE))),
p AS (SELECT max(snapshot_date) AS b FROM positions
      WHERE snapshot_date <= CAST((SELECT a FROM d) - INTERVAL 60 DAY AS DATE)),
now AS (SELECT account, round(sum(gross_value), 2) AS auc FROM pos
        WHERE snapshot_date = (SELECT a FROM d) AND asset_class IS NOT NULL AND asset_class <> 'Aluguel de Ações' GROUP BY account),
before AS (SELECT account, round(sum(gross_value), 2) AS prior_auc FROM pos
           WHERE snapshot_date = (SELECT b FROM p) AND asset_class IS NOT NULL AND asset_class <> 'Aluguel de Ações' GROUP BY account),
drops AS (SELECT now.account, upper(regexp_replace(coalesce(adv.advisor, ''), '^\s+|\s+$', '', 'g')) AS advisor, CAST(before.prior_auc - now.auc AS DECIMAL(38,2)) AS dr
          FROM now JOIN before ON before.account = now.account LEFT JOIN adv ON adv.account = now.account
          WHERE now.auc < before.prior_auc),
mb AS (SELECT *, CASE WHEN days_left <= 6 - (isodow((SELECT a FROM d)) - 1) THEN 'high'
                     WHEN days_left <= 30 THEN 'medium' END AS level
      FROM mat WHERE value >= 3000 AND advisor <> ''),
db AS (SELECT *, CASE WHEN days_dormant >= 60 THEN 'long' WHEN days_dormant >= 30 THEN 'short' END AS bucket
      FROM dorm WHERE advisor <> ''),
b AS (SELECT *, CASE WHEN dr > 100000 THEN 'big' WHEN dr > 30000 THEN 'moderate' END AS bucket
      FROM drops WHERE advisor <> ''),
g AS (SELECT advisor, bucket, count(*) AS n, sum(dr) AS total, arg_min(account, (-dr, account)) AS fa, max(dr) AS fv
      FROM b WHERE bucket IS NOT NULL GROUP BY advisor, bucket),
top AS (SELECT * FROM g WHERE bucket = 'big' OR advisor NOT IN (SELECT advisor FROM g WHERE bucket = 'big')),
cash_items AS (SELECT advisor, 'cash' AS kind,
       CASE WHEN sum(cash) >= 200000 THEN 'high' WHEN sum(cash) >= 50000 THEN 'medium' ELSE 'low' END AS level,
       CAST(count(*) AS BIGINT) AS n_accounts, CAST(sum(cash) AS DECIMAL(38,2)) AS total,
       arg_min(account, (-cash, account)) AS featured_account, CAST(max(cash) AS DECIMAL(38,2)) AS featured_value
FROM cash_rows WHERE advisor <> '' GROUP BY advisor),
mat_items AS (SELECT advisor, 'maturity' AS kind, level, CAST(count(*) AS BIGINT) AS n_rows, CAST(sum(value) AS DECIMAL(38,2)) AS total,
       arg_min(account, (days_left, -value, account)) AS featured_account, CAST(min(days_left) AS INTEGER) AS featured_days
FROM mb WHERE level IS NOT NULL GROUP BY advisor, level),
dorm_items AS (SELECT advisor, bucket, 'dormancy' AS kind,
       CASE WHEN bucket = 'long' THEN (CASE WHEN count(*) >= 3 THEN 'high' ELSE 'medium' END)
            ELSE (CASE WHEN count(*) >= 3 THEN 'medium' ELSE 'low' END) END AS level,
       CAST(count(*) AS BIGINT) AS n_accounts, arg_min(account, (-days_dormant, account)) AS featured_account,
       CAST(max(days_dormant) AS INTEGER) AS featured_days
FROM db WHERE bucket IS NOT NULL GROUP BY advisor, bucket),
drop_items AS (SELECT advisor, bucket, 'drop' AS kind,
       CASE WHEN bucket = 'big' THEN (CASE WHEN n >= 2 OR fv > 500000 THEN 'high' ELSE 'medium' END)
            ELSE (CASE WHEN n >= 2 THEN 'medium' ELSE 'low' END) END AS level,
       CAST(n AS BIGINT) AS n_accounts, CAST(total AS DECIMAL(38,2)) AS total, fa AS featured_account,
       CAST(fv AS DECIMAL(38,2)) AS featured_value
FROM top),
items AS (
  SELECT advisor, kind, level, NULL AS bucket, featured_account, 0 AS rule, 0 AS bo FROM cash_items
  UNION ALL SELECT advisor, kind, level, level, featured_account, 1, CASE level WHEN 'high' THEN 0 ELSE 1 END FROM mat_items
  UNION ALL SELECT advisor, kind, level, bucket, featured_account, 2, CASE bucket WHEN 'long' THEN 0 ELSE 1 END FROM dorm_items
  UNION ALL SELECT advisor, kind, level, bucket, featured_account, 3, CASE bucket WHEN 'big' THEN 0 ELSE 1 END FROM drop_items),
ranked AS (
  SELECT advisor, CAST(row_number() OVER (PARTITION BY advisor ORDER BY CASE level WHEN 'high' THEN 0 WHEN 'medium' THEN 1 ELSE 2 END,
                                         rule, bo) AS INTEGER) AS rank, kind, level, bucket, featured_account FROM items)
SELECT advisor, rank, kind, level, bucket, featured_account FROM ranked ORDER BY advisor, rank
