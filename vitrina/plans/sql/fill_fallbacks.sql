SELECT * REPLACE (coalesce(accepted_on, date) AS accepted_on,
  CASE WHEN sku IS NULL OR sku = '' THEN CASE WHEN article IS NOT NULL AND article <> '' THEN article ELSE '0' END ELSE sku END AS sku)
FROM ledger_entries
