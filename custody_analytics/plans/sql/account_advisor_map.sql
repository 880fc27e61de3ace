-- Advisor per account on the report date (latest snapshot day): active override beats the latest base month.
WITH as_of AS (SELECT max(snapshot_date) AS d FROM positions),
base AS (
  SELECT account_id, min(advisor) AS advisor FROM advisor_base
  WHERE month = (SELECT max(month) FROM advisor_base) GROUP BY account_id),
ov AS (
  SELECT account_id, advisor FROM (
    SELECT account_id, advisor, row_number() OVER (PARTITION BY account_id
      ORDER BY valid_from DESC, created_at DESC, advisor ASC) AS r
    FROM advisor_overrides, as_of
    WHERE valid_from <= as_of.d AND (valid_to IS NULL OR valid_to >= as_of.d)) WHERE r = 1)
SELECT coalesce(ov.account_id, base.account_id) AS account_id,
       upper(regexp_replace(CASE WHEN ov.account_id IS NOT NULL THEN ov.advisor ELSE base.advisor END,
                            '^\s+|\s+$', '', 'g')) AS advisor
FROM ov FULL OUTER JOIN base ON ov.account_id = base.account_id
