-- Client money and price movement per advisor and month, by joining consecutive account days.
WITH p AS (SELECT CASE WHEN regexp_matches(t, '^[0-9]+$') THEN (CASE WHEN ltrim(t, '0') = '' THEN '0' ELSE ltrim(t, '0') END) ELSE t END AS account, *
           FROM (SELECT regexp_replace(account_raw, '^\s+|\s+$', '', 'g') AS t, * FROM positions) WHERE asset_class <> 'Aluguel de Ações'),
h AS (SELECT account, snapshot_date, coalesce(asset_class, '~') || '|' || coalesce(name, '~') || '|' || coalesce(ticker, '~') || '|' || coalesce(isin, '~')
               || '|' || coalesce(side, '~') || '|' || coalesce(CAST(maturity_date AS VARCHAR), '~') AS k,
             sum(coalesce(quantity, 0)) AS q, sum(coalesce(gross_value, 0)) AS v FROM p GROUP BY ALL),
s AS (SELECT snapshot_date, lead(snapshot_date) OVER (ORDER BY snapshot_date) AS nxt FROM (SELECT DISTINCT snapshot_date FROM p)),
d AS (SELECT account, snapshot_date, lead(snapshot_date) OVER (PARTITION BY account ORDER BY snapshot_date) AS own
      FROM (SELECT DISTINCT account, snapshot_date FROM p)),
earlier AS (SELECT h.account, h.k, coalesce(d.own, s.nxt) AS day, q, v FROM h JOIN d USING (account, snapshot_date) JOIN s USING (snapshot_date)
            WHERE coalesce(d.own, s.nxt) IS NOT NULL),
later AS (SELECT account, k, snapshot_date AS day, q, v FROM h WHERE snapshot_date > (SELECT min(snapshot_date) FROM p)),
x AS (SELECT coalesce(e.account, l.account) AS account, coalesce(e.day, l.day) AS day, coalesce(e.q, 0) AS q0, coalesce(l.q, 0) AS q1,
             coalesce(e.v, 0) AS v0, coalesce(l.v, 0) AS v1
      FROM earlier e FULL OUTER JOIN later l ON e.account = l.account AND e.k = l.k AND e.day = l.day),
m AS (SELECT account, day, v1 - v0 AS change, CASE WHEN isfinite(q0) AND isfinite(q1) AND q0 <> 0 AND q1 <> 0 THEN CASE WHEN q0 = q1 THEN v1 ELSE CAST(CAST(v1 AS DOUBLE) * q0 / q1 AS DECIMAL(28,10)) END - v0 ELSE 0 END AS market FROM x),
o AS (SELECT account_id, arg_min(advisor, (-epoch(valid_from), -epoch_us(created_at), advisor)) AS advisor FROM advisor_overrides
      WHERE valid_from <= (SELECT max(snapshot_date) FROM positions) AND (valid_to IS NULL OR valid_to >= (SELECT max(snapshot_date) FROM positions)) GROUP BY 1),
b AS (SELECT account_id, min(advisor) AS advisor FROM advisor_base WHERE month = (SELECT max(month) FROM advisor_base) GROUP BY 1),
a AS (SELECT CAST(coalesce(o.account_id, b.account_id) AS VARCHAR) AS account,
             upper(regexp_replace(CASE WHEN o.account_id IS NOT NULL THEN o.advisor ELSE b.advisor END, '^\s+|\s+$', '', 'g')) AS advisor
      FROM o FULL OUTER JOIN b ON o.account_id = b.account_id)
SELECT coalesce(a.advisor, '') AS advisor, CAST(date_trunc('month', day) AS DATE) AS month, CAST(round(sum(change) - sum(market), 2) AS DOUBLE) AS flow, CAST(round(sum(market), 2) AS DOUBLE) AS market
FROM m LEFT JOIN a ON a.account = m.account GROUP BY 1, 2
