-- Current book: AuC per canonical account and class with client, advisor and investor profile.
WITH as_of AS (SELECT max(snapshot_date) AS d FROM positions),
p AS (
  SELECT CASE WHEN regexp_matches(t, '^[0-9]+$') THEN (CASE WHEN ltrim(t, '0') = '' THEN '0' ELSE ltrim(t, '0') END)
              ELSE t END AS account, asset_class, gross_value, snapshot_date
  FROM (SELECT regexp_replace(account_raw, '^\s+|\s+$', '', 'g') AS t, * FROM positions)
  WHERE snapshot_date = (SELECT d FROM as_of) AND asset_class IS NOT NULL AND asset_class <> 'Aluguel de Ações'),
agg AS (SELECT account, asset_class, CAST(round(sum(gross_value), 2) AS DECIMAL(38,2)) AS auc,
               max(snapshot_date) AS snapshot_date FROM p GROUP BY account, asset_class),
names AS (SELECT CAST(account_id AS VARCHAR) AS account, max(client) AS client FROM revenue
          WHERE client IS NOT NULL AND regexp_replace(client, '^\s+|\s+$', '', 'g') <> '' GROUP BY account_id),
base AS (SELECT account_id, min(advisor) AS advisor FROM advisor_base
         WHERE month = (SELECT max(month) FROM advisor_base) GROUP BY account_id),
ov AS (SELECT account_id, advisor FROM (
         SELECT account_id, advisor, row_number() OVER (PARTITION BY account_id
           ORDER BY valid_from DESC, created_at DESC, advisor ASC) AS r
         FROM advisor_overrides, as_of WHERE valid_from <= as_of.d AND (valid_to IS NULL OR valid_to >= as_of.d))
       WHERE r = 1),
adv AS (SELECT CAST(coalesce(ov.account_id, base.account_id) AS VARCHAR) AS account,
               upper(regexp_replace(CASE WHEN ov.account_id IS NOT NULL THEN ov.advisor ELSE base.advisor END,
                                    '^\s+|\s+$', '', 'g')) AS advisor
        FROM ov FULL OUTER JOIN base ON ov.account_id = base.account_id),
s AS (SELECT CASE WHEN regexp_matches(t, '^[0-9]+$') THEN (CASE WHEN ltrim(t, '0') = '' THEN '0' ELSE ltrim(t, '0') END)
                  ELSE t END AS account, profile, extracted_on
      FROM (SELECT regexp_replace(account_raw, '^\s+|\s+$', '', 'g') AS t, profile, extracted_on FROM suitability)),
prof AS (SELECT s.account, min(s.profile) AS profile FROM s
         JOIN (SELECT account, max(extracted_on) AS e FROM s GROUP BY account) l
           ON l.account = s.account AND l.e = s.extracted_on GROUP BY s.account)
SELECT agg.account, coalesce(names.client, '') AS client, coalesce(upper(adv.advisor), '') AS advisor,
       coalesce(prof.profile, 'Sem perfil') AS profile, agg.asset_class, agg.auc, agg.snapshot_date
FROM agg LEFT JOIN names ON names.account = agg.account LEFT JOIN adv ON adv.account = agg.account
LEFT JOIN prof ON prof.account = agg.account
