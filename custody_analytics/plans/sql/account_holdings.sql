-- Holdings of the account with the largest AuC on the latest snapshot, lending excluded.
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
kept AS (SELECT * FROM pos WHERE snapshot_date = (SELECT a FROM d) AND asset_class IS NOT NULL AND asset_class <> 'Aluguel de Ações'),
top AS (SELECT account FROM kept GROUP BY account ORDER BY round(sum(gross_value), 2) DESC, account LIMIT 1)
SELECT asset_class, coalesce(subclass, '') AS subclass, coalesce(name, '') AS name, coalesce(ticker, '') AS ticker,
       coalesce(isin, '') AS isin, coalesce(issuer, '') AS issuer, coalesce(rate_index, '') AS rate_index,
       coalesce(strftime(maturity_date, '%Y-%m-%d'), '') AS maturity_date, coalesce(quantity, 0.0) AS quantity,
       round(coalesce(price, 0.0), 4) AS price,
       CAST(round(coalesce(gross_value, 0), 2) AS DECIMAL(38,2)) AS gross_value,
       CAST(round(coalesce(net_value, 0), 2) AS DECIMAL(38,2)) AS net_value
FROM kept WHERE account = (SELECT account FROM top)
ORDER BY asset_class, gross_value DESC
