-- Position history with masked account text and scaled values (salt 'demo').
WITH p AS (SELECT *, CASE WHEN regexp_matches(t, '^[0-9]+(\.[0-9]*)?$') THEN (CASE WHEN ltrim(regexp_extract(t, '^([0-9]+)', 1), '0') = '' THEN '0' ELSE ltrim(regexp_extract(t, '^([0-9]+)', 1), '0') END) ELSE t END AS norm FROM (SELECT regexp_replace(account_raw, '^\s+|\s+$', '', 'g') AS t, * FROM positions)),
f AS (SELECT *, CAST(0.6 AS DECIMAL(10,4)) + CAST(('0x' || substr(sha256('demo:' || norm), 1, 8))::UBIGINT % 1000 AS DECIMAL(10,0)) * CAST(0.0008 AS DECIMAL(10,4)) AS k FROM p)
SELECT CASE WHEN account_raw IS NULL OR t = '' THEN account_raw
            ELSE CAST(('0x' || substr(sha256('demo:' || norm), 1, 8))::UBIGINT % 9000000 + 1000000 AS VARCHAR) END AS account_raw,
       snapshot_date, asset_class, subclass, name, ticker, isin, issuer, rate_index, maturity_date, side, quantity,
       CAST(round(CAST(price AS DECIMAL(38,10)) * k, 2) AS DOUBLE) AS price,
       CAST(round(gross_value * k, 2) AS DECIMAL(20,6)) AS gross_value, income_tax, iof_tax,
       CAST(round(net_value * k, 2) AS DECIMAL(20,6)) AS net_value, extra_info
FROM f
