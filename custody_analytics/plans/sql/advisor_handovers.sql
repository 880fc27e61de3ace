-- Days on which an account's responsible advisor differs from the day before, found by looking at every day.
WITH lim AS (SELECT max(snapshot_date) AS a FROM positions),
days AS (SELECT CAST(unnest(generate_series(TIMESTAMP '2025-06-01', CAST((SELECT a FROM lim) AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS day),
o AS (SELECT *, nfc_normalize(upper(regexp_replace(advisor, '^\s+|\s+$', '', 'g'))) AS who FROM advisor_overrides),
b AS (SELECT account_id, month, min(who) AS who FROM (
        SELECT account_id, month, nfc_normalize(upper(regexp_replace(coalesce(advisor, ''), '^\s+|\s+$', '', 'g'))) AS who
        FROM advisor_base) WHERE who <> '' GROUP BY ALL),
q AS (SELECT account_id, day FROM (SELECT account_id FROM advisor_base UNION SELECT account_id FROM advisor_overrides), days),
ov AS (SELECT q.account_id, q.day, arg_min(o.who, (-epoch(valid_from), -epoch_us(created_at), o.who)) AS who
       FROM q JOIN o ON o.account_id = q.account_id AND valid_from <= day AND (valid_to IS NULL OR valid_to >= day) GROUP BY ALL),
m AS (SELECT day, (SELECT max(month) FROM advisor_base WHERE month <= day) AS month FROM days),
resp AS (SELECT q.account_id, q.day, CASE WHEN ov.account_id IS NOT NULL THEN ov.who ELSE coalesce(b.who, '') END AS who
         FROM q JOIN m ON m.day = q.day LEFT JOIN ov ON ov.account_id = q.account_id AND ov.day = q.day
         LEFT JOIN b ON b.account_id = q.account_id AND b.month = m.month),
moved AS (SELECT *, lag(who) OVER (PARTITION BY account_id ORDER BY day) AS was FROM resp),
auc AS (SELECT try_cast(regexp_replace(account_raw, '^\s+|\s+$', '', 'g') AS BIGINT) AS account_id, snapshot_date, sum(gross_value) AS auc
        FROM positions WHERE asset_class <> 'Aluguel de Ações'
          AND regexp_matches(regexp_replace(account_raw, '^\s+|\s+$', '', 'g'), '^[0-9]+$') GROUP BY ALL)
SELECT moved.account_id, day AS changed_on, was AS from_advisor, who AS to_advisor,
       CAST(round(coalesce(auc.auc, 0), 2) AS DECIMAL(38,2)) AS auc
FROM moved LEFT JOIN auc ON auc.account_id = moved.account_id
     AND auc.snapshot_date = (SELECT max(snapshot_date) FROM positions WHERE snapshot_date < day)
WHERE was IS NOT NULL AND was <> who
