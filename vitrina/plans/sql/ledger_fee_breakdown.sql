WITH D AS (SELECT DISTINCT accrual_id, client_id, date, service_group, accrual_type, article, sku, name, qty, seller_price, accepted_on, platform, scheme, fee, localisation_index, delivery_hours, amount FROM ledger_entries),
M AS (SELECT client_id, date_trunc('month', date)::DATE AS month, service_group, sum(amount) AS amount, count(*) AS entries
      FROM D GROUP BY ALL),
S AS (SELECT client_id, month, amount AS sales FROM M WHERE service_group = 'Продажи')
SELECT M.client_id, a.name AS shop, M.month, M.service_group, M.amount, M.entries,
  CASE WHEN M.service_group IS DISTINCT FROM 'Продажи' AND S.sales <> 0 THEN -M.amount::DOUBLE / S.sales::DOUBLE * 100 END AS share_pct
FROM M LEFT JOIN S ON S.client_id = M.client_id AND S.month = M.month
LEFT JOIN accounts a ON a.client_id = M.client_id
