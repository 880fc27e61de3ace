-- Current committee lists: items whose latest change was an add, sorted.
WITH picks AS (
  SELECT json_extract_string(fields, '$.list_name') AS list_name, json_extract_string(fields, '$.item') AS item,
         op, seq FROM change_log WHERE entity = 'committee_pick'),
last AS (SELECT list_name, item, arg_max(op, seq) AS op FROM picks GROUP BY list_name, item)
SELECT list_name, coalesce(list_sort(list(item) FILTER (WHERE op = 'add')), []) AS items
FROM last GROUP BY list_name ORDER BY list_name
