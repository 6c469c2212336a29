WITH F AS (
  SELECT * EXCLUDE (_mx) FROM (
    SELECT *, max(extracted_at) OVER (PARTITION BY channel, sku, date) AS _mx
    FROM (SELECT DISTINCT * FROM channel_facts))
  WHERE sku IS NULL OR extracted_at = _mx
)
SELECT date, upper(sku) AS sku, sum(channel_stock) AS channel_stock FROM F
WHERE sku IS NOT NULL AND channel_stock IS NOT NULL GROUP BY date, upper(sku)
