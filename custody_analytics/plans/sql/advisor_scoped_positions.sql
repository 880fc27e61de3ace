-- Latest-snapshot rows of numeric accounts mapped to the advisor with the most accounts (case ignored).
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
who AS (SELECT advisor FROM adv WHERE advisor IS NOT NULL GROUP BY advisor ORDER BY count(*) DESC, advisor LIMIT 1)
SELECT pos.account, pos.account_raw, pos.snapshot_date, pos.asset_class, pos.name, pos.gross_value, pos.net_value
FROM pos WHERE pos.snapshot_date = (SELECT a FROM d)
  AND pos.account IN (SELECT account FROM adv WHERE upper(regexp_replace(advisor, '^\s+|\s+$', '', 'g')) = upper(regexp_replace((SELECT advisor FROM who), '^\s+|\s+$', '', 'g')))
