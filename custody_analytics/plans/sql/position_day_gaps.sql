-- Trimmed accounts of the latest snapshot times the weekdays without any stored snapshot, up to the load date.
WITH accounts AS (
  SELECT DISTINCT regexp_replace(account_raw, '^\s+|\s+$', '', 'g') AS account_raw FROM positions
  WHERE snapshot_date = (SELECT max(snapshot_date) FROM positions)),
days AS (
  SELECT CAST(g AS DATE) AS request_date FROM generate_series(DATE '2025-05-01',
    (SELECT max(request_date) FROM landed_responses WHERE endpoint = 'positions'), INTERVAL 1 DAY) AS t(g)
  WHERE isodow(CAST(g AS DATE)) <= 5
    AND CAST(g AS DATE) NOT IN (SELECT DISTINCT snapshot_date FROM positions))
SELECT accounts.account_raw, days.request_date FROM accounts, days
