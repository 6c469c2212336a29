WITH F AS (
  SELECT * EXCLUDE (_mx) FROM (
    SELECT *, max(extracted_at) OVER (PARTITION BY channel, sku, date) AS _mx
    FROM (SELECT DISTINCT * FROM channel_facts))
  WHERE sku IS NULL OR extracted_at = _mx
),
A AS (SELECT sku, coalesce(sum(clicks), 0) AS clicks, coalesce(sum(ad_clicks), 0) AS ad_clicks, coalesce(sum(carts), 0) AS carts,
        coalesce(sum(funnel_orders), 0) AS orders, coalesce(sum(funnel_sales), 0) AS sales
      FROM F WHERE channel = 'WB' AND sku IS NOT NULL AND date >= DATE '2026-12-01' - INTERVAL 30 DAY AND date < DATE '2026-12-01'
      GROUP BY sku)
SELECT *,
  CASE WHEN clicks <> 0 THEN carts / clicks END AS cart_rate,
  CASE WHEN carts <> 0 THEN orders / carts END AS order_rate,
  CASE WHEN clicks <> 0 THEN orders / clicks END AS click_to_order,
  CASE WHEN orders <> 0 THEN sales / orders END AS buyout_rate,
  CASE WHEN clicks <> 0 THEN ad_clicks / clicks END AS paid_share,
  CASE WHEN clicks <> 0 THEN 1 - ad_clicks / clicks END AS organic_share
FROM A
