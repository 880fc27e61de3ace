-- Class shares of each account's AuC on the latest snapshot against the snapshot thirty days earlier.
WITH d AS (SELECT max(snapshot_date) AS a FROM positions),
pr AS (SELECT max(snapshot_date) AS b FROM positions WHERE snapshot_date <= CAST((SELECT a FROM d) - INTERVAL 30 DAY AS DATE)),
p AS (
  SELECT CASE WHEN regexp_matches(t, '^[0-9]+$') THEN (CASE WHEN ltrim(t, '0') = '' THEN '0' ELSE ltrim(t, '0') END)
              ELSE t END AS account, *
  FROM (SELECT regexp_replace(account_raw, '^\s+|\s+$', '', 'g') AS t, * FROM positions)
  WHERE (snapshot_date = (SELECT a FROM d) OR snapshot_date = (SELECT b FROM pr))
    AND asset_class IS NOT NULL AND asset_class <> 'Aluguel de Ações'),
c AS (SELECT account, asset_class, sum(CASE WHEN snapshot_date = (SELECT a FROM d) THEN gross_value END) AS n,
             sum(CASE WHEN snapshot_date = (SELECT b FROM pr) THEN gross_value END) AS t FROM p GROUP BY 1, 2),
tot AS (SELECT account, sum(CASE WHEN snapshot_date = (SELECT a FROM d) THEN gross_value END) AS tn,
               sum(CASE WHEN snapshot_date = (SELECT b FROM pr) THEN gross_value END) AS tt FROM p GROUP BY 1),
s AS (SELECT c.account, c.asset_class,
             CAST(round(CAST(coalesce(c.n, 0) AS DECIMAL(38,10)) * 100 / tot.tn, 2) AS DOUBLE) AS share_pct,
             CAST(round(CAST(coalesce(c.t, 0) AS DECIMAL(38,10)) * 100 / tot.tt, 2) AS DOUBLE) AS prior_share_pct
      FROM c JOIN tot ON tot.account = c.account WHERE tot.tn > 0 AND tot.tt > 0)
SELECT account, asset_class, share_pct, prior_share_pct, round(share_pct - prior_share_pct, 2) AS drift_pct
FROM s ORDER BY account, asset_class
