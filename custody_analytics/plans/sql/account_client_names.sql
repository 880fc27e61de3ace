-- Greatest non-blank client name per account over all revenue history.
SELECT account_id, max(client) AS client FROM revenue
WHERE client IS NOT NULL AND regexp_replace(client, '^\s+|\s+$', '', 'g') <> ''
GROUP BY account_id
