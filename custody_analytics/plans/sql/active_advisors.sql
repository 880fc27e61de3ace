-- Distinct trimmed, upper-cased advisors of the latest base month and of overrides active on the report date.
WITH as_of AS (SELECT max(snapshot_date) AS d FROM positions),
names AS (
  SELECT advisor FROM advisor_base WHERE month = (SELECT max(month) FROM advisor_base)
  UNION ALL
  SELECT advisor FROM advisor_overrides, as_of
  WHERE valid_from <= as_of.d AND (valid_to IS NULL OR valid_to >= as_of.d))
SELECT DISTINCT upper(regexp_replace(advisor, '^\s+|\s+$', '', 'g')) AS advisor FROM names
WHERE advisor IS NOT NULL AND regexp_replace(advisor, '^\s+|\s+$', '', 'g') <> ''
ORDER BY advisor
