-- Latest close of each underlying referenced by the option positions of the latest day with options.
WITH opts AS (SELECT extra_info FROM positions WHERE asset_class = 'Derivativo'
                AND snapshot_date = (SELECT max(snapshot_date) FROM positions WHERE asset_class = 'Derivativo')),
u AS (SELECT DISTINCT regexp_extract(extra_info, 'Ref: *([^ |]*)', 1) AS underlying FROM opts),
s AS (SELECT underlying, CASE underlying WHEN 'VALEON' THEN 'VALE3.SA' WHEN 'PETRPN' THEN 'PETR4.SA'
                         WHEN 'PETRPP' THEN 'PETR3.SA' WHEN 'BRADPN' THEN 'BBDC4.SA' WHEN 'RENTON' THEN 'RENT3.SA'
                         ELSE underlying || '.SA' END AS symbol FROM u WHERE underlying <> ''),
q AS (SELECT symbol, quote_date, close, dense_rank() OVER (PARTITION BY symbol ORDER BY quote_date DESC) AS r
      FROM quotes WHERE quote_date <= (SELECT max(snapshot_date) FROM positions)),
last AS (SELECT symbol, arg_max(close, quote_date) AS close FROM q WHERE r <= 5 AND close IS NOT NULL GROUP BY symbol)
SELECT s.underlying, round(last.close, 2) AS price FROM s JOIN last ON last.symbol = s.symbol
