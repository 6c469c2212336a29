WITH F AS (
  SELECT * EXCLUDE (_mx) FROM (
    SELECT *, max(extracted_at) OVER (PARTITION BY channel, sku, date) AS _mx
    FROM (SELECT DISTINCT * FROM channel_facts))
  WHERE sku IS NULL OR extracted_at = _mx
),
R AS (SELECT * FROM F WHERE sku IS NOT NULL AND date <= DATE '2026-12-01'),
SD AS (SELECT channel, sku, max(date) AS stock_date FROM R WHERE channel_stock IS NOT NULL GROUP BY channel, sku),
ST AS (SELECT R.channel, R.sku, SD.stock_date, sum(R.channel_stock) AS stock FROM R JOIN SD
       ON R.channel IS NOT DISTINCT FROM SD.channel AND R.sku = SD.sku AND R.date = SD.stock_date GROUP BY ALL),
K AS (SELECT channel, sku, coalesce(sum(net_qty) FILTER (WHERE date >= DATE '2026-12-01' - INTERVAL 30 DAY AND date < DATE '2026-12-01'), 0) / 30.0 AS sales_30
      FROM R GROUP BY channel, sku)
SELECT K.channel, K.sku, ST.stock_date, ST.stock, K.sales_30,
  CASE WHEN K.sales_30 <> 0 AND ST.stock IS NOT NULL THEN ST.stock / K.sales_30 END AS cover_days
FROM K LEFT JOIN ST ON K.channel IS NOT DISTINCT FROM ST.channel AND K.sku = ST.sku
