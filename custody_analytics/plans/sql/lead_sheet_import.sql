-- Prospect-sheet lines with outcome, first error and parsed amounts.
WITH c AS (SELECT DISTINCT upload_id, line_no, owner_uid, nullif(regexp_replace(name, '^\s+|\s+$', '', 'g'), '') AS name, nullif(regexp_replace(ranking, '^\s+|\s+$', '', 'g'), '') AS ranking,
                  nullif(regexp_replace(temperature, '^\s+|\s+$', '', 'g'), '') AS temperature, nullif(regexp_replace(total_auc, '^\s+|\s+$', '', 'g'), '') AS total_auc, nullif(regexp_replace(custody_auc, '^\s+|\s+$', '', 'g'), '') AS custody_auc
           FROM lead_sheet),
l AS (SELECT *, CASE WHEN ranking IS NOT NULL AND ranking NOT IN ('Com certeza', 'Possivelmente', 'Stand By', 'Desafio', 'Não Vem')
                     THEN 'ranking'
                     WHEN temperature IS NOT NULL AND temperature NOT IN ('Quente', 'Morno', 'Frio', 'LEAD')
                     THEN 'temperature' END AS error,
             (CASE WHEN regexp_matches(replace(total_auc, ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN CAST(replace(total_auc, ',', '.') AS DOUBLE) END) AS t, (CASE WHEN regexp_matches(replace(custody_auc, ',', '.'), '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$') THEN CAST(replace(custody_auc, ',', '.') AS DOUBLE) END) AS u
      FROM c WHERE name IS NOT NULL AND NOT starts_with(name, '⚠'))
SELECT upload_id, line_no, CASE WHEN error IS NULL THEN 'accepted' ELSE 'rejected' END AS outcome, error, owner_uid,
       name, ranking, temperature, t AS total_auc, u AS custody_auc, round(coalesce(t, 0) - coalesce(u, 0), 2) AS potential_auc
FROM l
