-- Advisor overrides as a dated back-office list, newest start first.
SELECT account_id, advisor, strftime(valid_from, '%d/%m/%Y') AS valid_from,
       coalesce(strftime(valid_to, '%d/%m/%Y'), '') AS valid_to, coalesce(reason, '') AS reason,
       strftime(created_at AT TIME ZONE 'UTC', '%d/%m/%Y %H:%M') AS created_at, coalesce(created_by, '') AS created_by
FROM advisor_overrides ORDER BY advisor_overrides.valid_from DESC
