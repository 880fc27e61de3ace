-- Revenue history with masked accounts, names and amounts (salt 'demo').
SELECT reference_date, revenue_date,
  CAST(CASE WHEN account_id IS NULL THEN NULL ELSE
    ('0x' || substr(sha256('demo:' || CAST(account_id AS VARCHAR)), 1, 8))::UBIGINT % 9000000 + 1000000 END AS BIGINT)
    AS account_id,
  CASE WHEN client IS NULL OR regexp_replace(client, '^\s+|\s+$', '', 'g') = '' THEN client ELSE
    'Cliente ' || lpad(CAST(('0x' || substr(sha256('demo:' || regexp_replace(client, '^\s+|\s+$', '', 'g')), 1, 8))::UBIGINT
                             % 10000 AS VARCHAR), 4, '0') END AS client,
  CASE WHEN advisor IS NULL OR regexp_replace(advisor, '^\s+|\s+$', '', 'g') = '' THEN advisor ELSE
    'Assessor ' || lpad(CAST(('0x' || substr(sha256('demo:' || regexp_replace(advisor, '^\s+|\s+$', '', 'g')), 1, 8))::UBIGINT
                              % 10000 AS VARCHAR), 4, '0') END AS advisor,
  CASE WHEN advisor_code IS NULL OR regexp_replace(advisor_code, '^\s+|\s+$', '', 'g') = '' THEN advisor_code ELSE
    'Assessor ' || lpad(CAST(('0x' || substr(sha256('demo:' || regexp_replace(advisor_code, '^\s+|\s+$', '', 'g')), 1, 8))::UBIGINT
                              % 10000 AS VARCHAR), 4, '0') END AS advisor_code,
  CASE WHEN main_advisor IS NULL OR regexp_replace(main_advisor, '^\s+|\s+$', '', 'g') = '' THEN main_advisor ELSE
    'Assessor ' || lpad(CAST(('0x' || substr(sha256('demo:' || regexp_replace(main_advisor, '^\s+|\s+$', '', 'g')), 1, 8))::UBIGINT
                              % 10000 AS VARCHAR), 4, '0') END AS main_advisor,
  category, payout_category, product, asset, revenue_type,
  CAST(round(gross_revenue * f, 2) AS DECIMAL(20,6)) AS gross_revenue,
  CAST(round(net_revenue * f, 2) AS DECIMAL(20,6)) AS net_revenue,
  CAST(round(gross_commission * f, 2) AS DECIMAL(20,6)) AS gross_commission,
  CAST(round(net_commission * f, 2) AS DECIMAL(20,6)) AS net_commission,
  payout_rate,
  CAST(round(net_payout * f, 2) AS DECIMAL(20,6)) AS net_payout
FROM (SELECT *, CAST(0.6 AS DECIMAL(10,4)) + CAST(('0x' || substr(sha256('demo:' || CAST(account_id AS VARCHAR)), 1, 8))::UBIGINT % 1000
                                                  AS DECIMAL(10,0)) * CAST(0.0008 AS DECIMAL(10,4)) AS f FROM revenue)
