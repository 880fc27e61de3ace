-- Maturity items per advisor: due by the coming Sunday is high, later within thirty days medium.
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
mat AS (SELECT x.account, upper(regexp_replace(coalesce(adv.advisor, ''), '^\s+|\s+$', '', 'g')) AS advisor, x.value,
             CAST(x.maturity_date - (SELECT a FROM d) AS INTEGER) AS days_left FROM (
      SELECT account, asset_class, name, maturity_date, CAST(round(sum(gross_value), 2) AS DECIMAL(38,2)) AS value
      FROM pos WHERE snapshot_date = (SELECT a FROM d)
        AND maturity_date BETWEEN (SELECT a FROM d) AND CAST((SELECT a FROM d) + INTERVAL 30 DAY AS DATE)
        AND asset_class IS NOT NULL AND asset_class NOT IN ('Ação', 'Caixa', 'Aluguel de Ações', 'Derivativo')
      GROUP BY account, asset_class, name, maturity_date) x LEFT JOIN adv ON adv.account = x.account),
b AS (SELECT *, CASE WHEN days_left <= 6 - (isodow((SELECT a FROM d)) - 1) THEN 'high'
                     WHEN days_left <= 30 THEN 'medium' END AS level
      FROM mat WHERE value >= 3000 AND advisor <> '')
SELECT advisor, 'maturity' AS kind, level, CAST(count(*) AS BIGINT) AS n_rows, CAST(sum(value) AS DECIMAL(38,2)) AS total,
       arg_min(account, (days_left, -value, account)) AS featured_account, CAST(min(days_left) AS INTEGER) AS featured_days
FROM b WHERE level IS NOT NULL GROUP BY advisor, level
