-- Offers of the latest weekly extraction of the bank-bond shelf.
SELECT * FROM fixed_income_offers WHERE extracted_on = (SELECT max(extracted_on) FROM fixed_income_offers)
ORDER BY product_name, risk_level, tax_value DESC
