-- Profile of each canonical account's newest suitability extraction.
WITH s AS (
  SELECT CASE WHEN regexp_matches(t, '^[0-9]+$') THEN (CASE WHEN ltrim(t, '0') = '' THEN '0' ELSE ltrim(t, '0') END)
              ELSE t END AS account, profile, extracted_on
  FROM (SELECT regexp_replace(account_raw, '^\s+|\s+$', '', 'g') AS t, profile, extracted_on FROM suitability)),
last AS (SELECT account, max(extracted_on) AS extracted_on FROM s GROUP BY account)
SELECT last.account, min(s.profile) AS profile, last.extracted_on
FROM last JOIN s ON s.account = last.account AND s.extracted_on = last.extracted_on
GROUP BY last.account, last.extracted_on
