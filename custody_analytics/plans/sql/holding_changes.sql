-- Each account day's holdings against those of the account's previous day.
WITH p AS (SELECT CASE WHEN regexp_matches(t, '^[0-9]+$') THEN (CASE WHEN ltrim(t, '0') = '' THEN '0' ELSE ltrim(t, '0') END) ELSE t END AS account, *
           FROM (SELECT regexp_replace(account_raw, '^\s+|\s+$', '', 'g') AS t, * FROM positions)),
h AS (SELECT account, snapshot_date, asset_class, name, ticker, isin, side, maturity_date,
             sum(coalesce(quantity, 0)) AS q, sum(coalesce(gross_value, 0)) AS v FROM p GROUP BY ALL),
d AS (SELECT account, snapshot_date, lag(snapshot_date) OVER (PARTITION BY account ORDER BY snapshot_date) AS prior
      FROM (SELECT DISTINCT account, snapshot_date FROM p)),
now AS (SELECT h.*, d.prior FROM h JOIN d USING (account, snapshot_date) WHERE d.prior IS NOT NULL),
was AS (SELECT h.*, d.snapshot_date AS at FROM h JOIN d ON d.account = h.account AND d.prior = h.snapshot_date),
x AS (SELECT coalesce(now.account, was.account) AS account, coalesce(now.snapshot_date, was.at) AS snapshot_date,
             coalesce(now.prior, was.snapshot_date) AS prior_date, coalesce(now.asset_class, was.asset_class) AS asset_class,
             coalesce(now.name, was.name) AS name, coalesce(now.ticker, was.ticker) AS ticker, coalesce(now.isin, was.isin) AS isin,
             coalesce(now.side, was.side) AS side, coalesce(now.maturity_date, was.maturity_date) AS maturity_date,
             CASE WHEN was.account IS NULL THEN 'opened' WHEN now.account IS NULL THEN 'closed'
                  WHEN abs(now.q - was.q) > 0.000001 THEN 'changed' END AS change,
             coalesce(was.q, 0.0) AS prior_quantity, coalesce(now.q, 0.0) AS quantity,
             CAST(round(coalesce(was.v, 0), 2) AS DECIMAL(38,2)) AS prior_value, CAST(round(coalesce(now.v, 0), 2) AS DECIMAL(38,2)) AS value
      FROM now FULL OUTER JOIN was ON now.account = was.account AND now.snapshot_date = was.at
        AND now.asset_class IS NOT DISTINCT FROM was.asset_class AND now.name IS NOT DISTINCT FROM was.name
        AND now.ticker IS NOT DISTINCT FROM was.ticker AND now.isin IS NOT DISTINCT FROM was.isin
        AND now.side IS NOT DISTINCT FROM was.side AND now.maturity_date IS NOT DISTINCT FROM was.maturity_date)
SELECT * FROM x WHERE change IS NOT NULL
