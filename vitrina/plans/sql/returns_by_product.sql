WITH L AS (
  SELECT * FROM market_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY fetched_at DESC) = 1
),
B AS (SELECT unnest(r.items) AS i FROM (SELECT unnest(returns) AS r FROM L)),
I AS (
  SELECT i.shopSku AS article, CASE WHEN status LIKE 'CANCELLED%' THEN 0 ELSE coalesce(i.count, 0) END AS ordered, 0 AS returned, 0 AS lost,
    0::DECIMAL(28,2) AS refunded, NULL AS reason
  FROM (SELECT status, unnest(items) AS i FROM L)
  UNION ALL
  SELECT i.shopSku, 0, coalesce(i.count, 0), CASE WHEN i.instances[1].status IN ('LOST', 'UTILIZED') THEN coalesce(i.count, 0) ELSE 0 END,
    coalesce(list_sum(list_transform(i.decisions, lambda d: CASE WHEN d.decisionType = 'DECLINE_REFUND' THEN 0
                                     ELSE coalesce(round(d.refundAmount, 2)::DECIMAL(28,2), 0) END)), 0),
    nullif(i.decisions[1].comment, '')
  FROM B
),
K AS (
  SELECT I.*, coalesce((SELECT min(sku) FROM sku_catalog WHERE sku_upper = upper(article)),
                       (SELECT min(sku) FROM sku_catalog WHERE yandex_sku = article)) AS sku FROM I
),
T AS (
  SELECT sku, reason FROM K WHERE reason IS NOT NULL GROUP BY sku, reason
  QUALIFY row_number() OVER (PARTITION BY sku ORDER BY count(*) DESC, reason) = 1
),
S AS (
  SELECT sku, sum(ordered) AS ordered_units, sum(returned) AS returned_units, sum(lost) AS lost_units, sum(refunded) AS refunded FROM K GROUP BY sku
)
SELECT S.*, 100.0::DOUBLE * returned_units / nullif(ordered_units, 0) AS return_pct, T.reason AS top_reason
FROM S LEFT JOIN T ON S.sku IS NOT DISTINCT FROM T.sku
