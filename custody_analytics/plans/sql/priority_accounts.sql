-- Accounts scored over the four interactive alert lists (cash 3, maturity 2, dormant 2, drop 1), top twenty.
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
cash AS (SELECT account, cash, row_number() OVER (ORDER BY cash DESC, account) AS r FROM (
           SELECT account, round(sum(CASE WHEN asset_class = 'Caixa' THEN gross_value END), 2) AS cash FROM pos
           WHERE snapshot_date = (SELECT a FROM d) GROUP BY account) WHERE cash >= 5000 ORDER BY cash DESC, account LIMIT 50),
mat AS (SELECT account, row_number() OVER (ORDER BY maturity_date, value DESC, account, asset_class, subclass NULLS FIRST,
                                            name NULLS FIRST) AS r FROM (
          SELECT account, asset_class, subclass, name, maturity_date, round(sum(gross_value), 2) AS value FROM pos
          WHERE snapshot_date = (SELECT a FROM d)
            AND maturity_date BETWEEN (SELECT a FROM d) AND CAST((SELECT a FROM d) + INTERVAL 90 DAY AS DATE)
            AND asset_class IS NOT NULL AND asset_class NOT IN ('Ação', 'Caixa', 'Aluguel de Ações', 'Derivativo')
          GROUP BY account, asset_class, subclass, name, maturity_date)
        ORDER BY r LIMIT 100),
funded AS (SELECT account, round(sum(gross_value), 2) AS auc FROM pos WHERE snapshot_date = (SELECT a FROM d) AND asset_class IS NOT NULL AND asset_class <> 'Aluguel de Ações'
           GROUP BY account),
first_day AS (SELECT account, min(snapshot_date) AS f FROM pos GROUP BY account),
last_rev AS (SELECT CAST(account_id AS VARCHAR) AS account, max(reference_date) AS l FROM revenue GROUP BY account_id),
dorm AS (SELECT account, row_number() OVER (ORDER BY days DESC, account) AS r FROM (
           SELECT funded.account, (SELECT a FROM d) - coalesce(last_rev.l, first_day.f) AS days FROM funded
           LEFT JOIN last_rev ON last_rev.account = funded.account LEFT JOIN first_day ON first_day.account = funded.account
           WHERE funded.auc > 1000 AND (last_rev.l IS NULL OR last_rev.l < CAST((SELECT a FROM d) - INTERVAL 60 DAY AS DATE)))
         ORDER BY r LIMIT 50),
p AS (SELECT max(snapshot_date) AS b FROM positions
      WHERE snapshot_date <= CAST((SELECT a FROM d) - INTERVAL 60 DAY AS DATE)),
now AS (SELECT account, round(sum(gross_value), 2) AS auc FROM pos
        WHERE snapshot_date = (SELECT a FROM d) AND asset_class IS NOT NULL AND asset_class <> 'Aluguel de Ações' GROUP BY account),
before AS (SELECT account, round(sum(gross_value), 2) AS prior_auc FROM pos
           WHERE snapshot_date = (SELECT b FROM p) AND asset_class IS NOT NULL AND asset_class <> 'Aluguel de Ações' GROUP BY account),
drops AS (SELECT account, row_number() OVER (ORDER BY delta, account) AS r FROM (
            SELECT now.account, now.auc - before.prior_auc AS delta FROM now JOIN before ON before.account = now.account
            WHERE now.auc < before.prior_auc) ORDER BY r LIMIT 50),
tagged AS (SELECT account, 0 AS k, min(r) AS r FROM cash GROUP BY account
           UNION ALL SELECT account, 1, min(r) FROM mat GROUP BY account
           UNION ALL SELECT account, 2, min(r) FROM dorm GROUP BY account
           UNION ALL SELECT account, 3, min(r) FROM drops GROUP BY account),
scored AS (SELECT account, sum(CASE k WHEN 0 THEN 3 WHEN 1 THEN 2 WHEN 2 THEN 2 ELSE 1 END) AS score,
                  list(CASE k WHEN 0 THEN 'cash' WHEN 1 THEN 'maturity' WHEN 2 THEN 'dormant' ELSE 'drop' END ORDER BY k) AS alerts,
                  min(k) AS fk, arg_min(r, k) AS fr FROM tagged GROUP BY account),
x AS (SELECT * FROM scored ORDER BY score DESC, fk, fr, account LIMIT 20)
SELECT x.account, coalesce(names.client, '') AS client, coalesce(adv.advisor, '') AS advisor, CAST(x.score AS INTEGER) AS score, x.alerts, CAST(cash.cash AS DECIMAL(38,2)) AS cash
FROM x LEFT JOIN names ON names.account = x.account LEFT JOIN adv ON adv.account = x.account LEFT JOIN cash ON cash.account = x.account
