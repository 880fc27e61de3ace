-- Canonical accounts of positions missing from the first-seen registry, with their first stored day.
WITH acc AS (
  SELECT CASE WHEN regexp_matches(t, '^[0-9]+$') THEN (CASE WHEN ltrim(t, '0') = '' THEN '0' ELSE ltrim(t, '0') END)
              ELSE t END AS account, snapshot_date
  FROM (SELECT regexp_replace(account_raw, '^\s+|\s+$', '', 'g') AS t, snapshot_date FROM positions))
SELECT account, min(snapshot_date) AS first_seen_date FROM acc
WHERE account NOT IN (SELECT account FROM first_seen WHERE account IS NOT NULL)
GROUP BY account
