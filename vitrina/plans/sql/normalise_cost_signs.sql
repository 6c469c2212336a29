WITH F AS (
  SELECT * EXCLUDE (_mx) FROM (
    SELECT *, max(extracted_at) OVER (PARTITION BY channel, sku, date) AS _mx
    FROM (SELECT DISTINCT * FROM channel_facts))
  WHERE sku IS NULL OR extracted_at = _mx
)
SELECT channel, sku, date,
  CASE WHEN channel = 'Ozon' THEN abs(sum(returns_amount)) ELSE sum(returns_amount) END AS returns_amount,
  CASE WHEN channel = 'Ozon' THEN abs(sum(logistics_fwd)) ELSE sum(logistics_fwd) END AS logistics_fwd,
  CASE WHEN channel = 'Ozon' THEN abs(sum(logistics_rev)) ELSE sum(logistics_rev) END AS logistics_rev
FROM F WHERE sku IS NOT NULL GROUP BY channel, sku, date
