-- Payouts per month, account and paid advisor where another advisor was responsible.
WITH r AS (SELECT reference_date, account_id, net_payout,
                  nfc_normalize(upper(regexp_replace(coalesce(advisor, ''), '^\s+|\s+$', '', 'g'))) AS paid FROM revenue),
o AS (SELECT *, nfc_normalize(upper(regexp_replace(advisor, '^\s+|\s+$', '', 'g'))) AS who FROM advisor_overrides),
b AS (SELECT account_id, month, min(who) AS who FROM (
        SELECT account_id, month, nfc_normalize(upper(regexp_replace(coalesce(advisor, ''), '^\s+|\s+$', '', 'g'))) AS who
        FROM advisor_base) WHERE who <> '' GROUP BY ALL),
q AS (SELECT DISTINCT reference_date, account_id FROM r),
ov AS (SELECT q.reference_date, q.account_id, o.who,
              row_number() OVER (PARTITION BY q.reference_date, q.account_id ORDER BY valid_from DESC, created_at DESC, o.who) AS n
       FROM q JOIN o ON o.account_id = q.account_id AND valid_from <= reference_date AND (valid_to IS NULL OR valid_to >= reference_date)),
resp AS (SELECT q.reference_date, q.account_id, CASE WHEN ov.n = 1 THEN ov.who ELSE b.who END AS who
         FROM q LEFT JOIN ov ON ov.reference_date = q.reference_date AND ov.account_id = q.account_id AND ov.n = 1
         LEFT JOIN b ON b.account_id = q.account_id
              AND b.month = (SELECT max(month) FROM advisor_base WHERE month <= q.reference_date))
SELECT r.reference_date, r.account_id, r.paid AS paid_advisor, resp.who AS responsible_advisor, count(*) AS n_lines,
       CAST(round(sum(coalesce(net_payout, 0)), 2) AS DECIMAL(38,2)) AS net_payout
FROM r JOIN resp ON resp.reference_date = r.reference_date AND resp.account_id = r.account_id
WHERE resp.who <> '' AND resp.who <> r.paid GROUP BY ALL
