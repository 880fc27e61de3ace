-- Runs of stored days without an account, found by listing every stored day of its span.
WITH p AS (SELECT CASE WHEN regexp_matches(t, '^[0-9]+$') THEN (CASE WHEN ltrim(t, '0') = '' THEN '0' ELSE ltrim(t, '0') END) ELSE t END AS account, *
           FROM (SELECT regexp_replace(account_raw, '^\s+|\s+$', '', 'g') AS t, * FROM positions)),
t AS (SELECT account, snapshot_date, coalesce(sum(gross_value) FILTER (asset_class <> 'Aluguel de Ações'), 0) AS auc FROM p GROUP BY ALL),
d AS (SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS n FROM (SELECT DISTINCT snapshot_date FROM positions)),
span AS (SELECT account, min(snapshot_date) AS lo, max(snapshot_date) AS hi FROM t GROUP BY account),
miss AS (SELECT s.account, d.snapshot_date, d.n - row_number() OVER (PARTITION BY s.account ORDER BY d.n) AS run
         FROM span s JOIN d ON d.snapshot_date BETWEEN s.lo AND s.hi ANTI JOIN t ON t.account = s.account AND t.snapshot_date = d.snapshot_date),
runs AS (SELECT account, min(snapshot_date) AS missing_from, max(snapshot_date) AS missing_to, count(*) AS n_days FROM miss GROUP BY account, run)
SELECT r.account, missing_from, missing_to, n_days,
       CAST(round((SELECT arg_max(auc, snapshot_date) FROM t WHERE t.account = r.account AND snapshot_date < missing_from), 2) AS DECIMAL(38,2)) AS auc_before,
       CAST(round((SELECT arg_min(auc, snapshot_date) FROM t WHERE t.account = r.account AND snapshot_date > missing_to), 2) AS DECIMAL(38,2)) AS auc_after
FROM runs r
