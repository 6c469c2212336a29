WITH F AS (
  SELECT * EXCLUDE (_mx) FROM (
    SELECT *, max(extracted_at) OVER (PARTITION BY channel, sku, date) AS _mx
    FROM (SELECT DISTINCT * FROM channel_facts))
  WHERE sku IS NULL OR extracted_at = _mx
),
D AS (SELECT sku, date, coalesce(sum(clicks), 0) AS clicks, coalesce(sum(carts), 0) AS carts, coalesce(sum(funnel_orders), 0) AS o,
        coalesce(sum(funnel_sales), 0) AS s, coalesce(sum(negatives), 0) AS neg
      FROM F WHERE channel = 'WB' AND sku IS NOT NULL GROUP BY sku, date)
SELECT a.sku, a.date,
  sum(b.clicks) FILTER (WHERE b.date > a.date - 6) / 6.0 AS clicks_6, sum(b.clicks) / 30.0 AS clicks_30,
  sum(b.o) FILTER (WHERE b.date > a.date - 6) / 6.0 AS orders_6, sum(b.o) / 30.0 AS orders_30,
  sum(b.s) FILTER (WHERE b.date > a.date - 6) / 6.0 AS sales_6, sum(b.s) / 30.0 AS sales_30,
  sum(b.neg) FILTER (WHERE b.date > a.date - 6) / 6.0 AS negatives_6, sum(b.neg) / 30.0 AS negatives_30,
  CASE WHEN sum(b.clicks) FILTER (WHERE b.date > a.date - 6) <> 0 THEN sum(b.carts) FILTER (WHERE b.date > a.date - 6) / sum(b.clicks) FILTER (WHERE b.date > a.date - 6) END AS cart_rate_6,
  CASE WHEN sum(b.clicks) <> 0 THEN sum(b.carts) / sum(b.clicks) END AS cart_rate_30,
  CASE WHEN sum(b.o) FILTER (WHERE b.date > a.date - 6) <> 0 THEN sum(b.s) FILTER (WHERE b.date > a.date - 6) / sum(b.o) FILTER (WHERE b.date > a.date - 6) END AS buyout_rate_6,
  CASE WHEN sum(b.o) <> 0 THEN sum(b.s) / sum(b.o) END AS buyout_rate_30
FROM D a JOIN D b ON a.sku = b.sku AND b.date BETWEEN a.date - 29 AND a.date
GROUP BY a.sku, a.date
