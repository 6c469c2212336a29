WITH D AS (SELECT DISTINCT accrual_id, client_id, date, service_group, accrual_type, article, sku, name, qty, seller_price, accepted_on, platform, scheme, fee, localisation_index, delivery_hours, amount FROM ledger_entries
           WHERE date >= DATE '2026-12-01' - INTERVAL 90 DAY AND date < DATE '2026-12-01'),
K AS (SELECT row_number() OVER () AS rid, * FROM D),
J AS (SELECT K.rid, min(c.sku) AS sku FROM K JOIN sku_catalog c ON upper(K.article) = c.sku_upper OR K.article = c.ozon_article
      GROUP BY K.rid),
X AS (SELECT J.sku, c.line, K.date, K.service_group, K.amount FROM K JOIN J ON J.rid = K.rid JOIN sku_catalog c ON c.sku = J.sku)
SELECT sku, date, line,
  sum(amount) FILTER (WHERE service_group = 'Продажи') AS sales,
  sum(amount) FILTER (WHERE service_group = 'Возвраты') AS returns,
  sum(amount) FILTER (WHERE service_group = 'Услуги доставки') AS logistics,
  sum(amount) FILTER (WHERE service_group = 'Вознаграждение') AS commission,
  sum(amount) FILTER (WHERE service_group = 'Продвижение') AS ads,
  sum(amount) FILTER (WHERE service_group IS NULL OR service_group NOT IN ('Продажи', 'Возвраты', 'Услуги доставки', 'Вознаграждение', 'Продвижение')) AS other
FROM X GROUP BY sku, date, line
HAVING count(amount) > 0
