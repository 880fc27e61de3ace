-- Funded accounts with a missing, expired or soon expiring investor profile.
WITH d AS (SELECT max(snapshot_date) AS a FROM positions),
pos AS (SELECT CASE WHEN regexp_matches(t, '^[0-9]+$') THEN (CASE WHEN ltrim(t, '0') = '' THEN '0' ELSE ltrim(t, '0') END) ELSE t END AS account, *
        FROM (SELECT regexp_replace(account_raw, '^\s+|\s+$', '', 'g') AS t, * FROM positions)),
auc AS (SELECT account, CAST(round(sum(gross_value), 2) AS DECIMAL(38,2)) AS auc FROM pos, d
        WHERE snapshot_date = d.a AND asset_class <> 'Aluguel de Ações' GROUP BY account),
s AS (SELECT CASE WHEN regexp_matches(t, '^[0-9]+$') THEN (CASE WHEN ltrim(t, '0') = '' THEN '0' ELSE ltrim(t, '0') END) ELSE t END AS account, *
      FROM (SELECT regexp_replace(account_raw, '^\s+|\s+$', '', 'g') AS t, * FROM suitability)),
prof AS (SELECT account, min(profile) AS profile, max(expires_on) AS expires_on FROM s
         WHERE extracted_on = (SELECT max(extracted_on) FROM s x WHERE x.account = s.account) GROUP BY account),
names AS (SELECT CAST(account_id AS VARCHAR) AS account, max(client) AS client FROM revenue
          WHERE regexp_replace(client, '^\s+|\s+$', '', 'g') <> '' GROUP BY account_id),
o AS (SELECT account_id, arg_min(advisor, (-epoch(valid_from), -epoch_us(created_at), advisor)) AS advisor FROM advisor_overrides, d
      WHERE valid_from <= d.a AND (valid_to IS NULL OR valid_to >= d.a) GROUP BY 1),
b AS (SELECT account_id, min(advisor) AS advisor FROM advisor_base WHERE month = (SELECT max(month) FROM advisor_base) GROUP BY 1),
adv AS (SELECT CAST(coalesce(o.account_id, b.account_id) AS VARCHAR) AS account,
               upper(regexp_replace(CASE WHEN o.account_id IS NOT NULL THEN o.advisor ELSE b.advisor END, '^\s+|\s+$', '', 'g')) AS advisor
        FROM o FULL OUTER JOIN b ON o.account_id = b.account_id),
x AS (SELECT auc.account, coalesce(client, '') AS client, coalesce(advisor, '') AS advisor, profile, expires_on,
             CAST(expires_on - d.a AS INTEGER) AS days_left,
             CASE WHEN profile IS NULL OR expires_on IS NULL THEN 'missing' WHEN expires_on < d.a THEN 'expired'
                  WHEN expires_on <= d.a + 90 THEN 'due' END AS state, auc
      FROM d, auc LEFT JOIN prof USING (account) LEFT JOIN names USING (account) LEFT JOIN adv USING (account) WHERE auc > 0)
SELECT * FROM x WHERE state IS NOT NULL
