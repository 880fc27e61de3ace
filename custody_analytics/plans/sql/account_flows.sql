-- Accounts opened (first-seen days) and closed (last stored month) per month of the history period.
WITH d AS (SELECT max(snapshot_date) AS a, CAST(max(snapshot_date) - INTERVAL 12 MONTH AS DATE) AS lo FROM positions),
opened AS (SELECT CAST(date_trunc('month', first_seen_date) AS DATE) AS month, count(*) AS opened
           FROM first_seen, d WHERE first_seen_date BETWEEN d.lo AND d.a GROUP BY 1),
acc AS (SELECT CASE WHEN regexp_matches(t, '^[0-9]+$') THEN (CASE WHEN ltrim(t, '0') = '' THEN '0' ELSE ltrim(t, '0') END)
                    ELSE t END AS account, snapshot_date
        FROM (SELECT regexp_replace(account_raw, '^\s+|\s+$', '', 'g') AS t, snapshot_date FROM positions)),
last_seen AS (SELECT account, CAST(date_trunc('month', max(snapshot_date)) AS DATE) AS m FROM acc GROUP BY account),
closed AS (SELECT m AS month, count(*) AS closed FROM last_seen, d
           WHERE m BETWEEN CAST(date_trunc('month', d.lo) AS DATE) AND CAST(date_trunc('month', d.a) AS DATE)
             AND m < CAST(date_trunc('month', d.a) AS DATE) GROUP BY 1)
SELECT coalesce(o.month, c.month) AS month, CAST(coalesce(o.opened, 0) AS BIGINT) AS opened,
       CAST(coalesce(c.closed, 0) AS BIGINT) AS closed,
       CAST(coalesce(o.opened, 0) - coalesce(c.closed, 0) AS BIGINT) AS net
FROM opened o FULL OUTER JOIN closed c ON o.month = c.month ORDER BY 1
