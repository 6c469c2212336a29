WITH F AS (
  SELECT * EXCLUDE (_mx) FROM (
    SELECT *, max(extracted_at) OVER (PARTITION BY channel, sku, date) AS _mx
    FROM (SELECT DISTINCT * FROM channel_facts))
  WHERE sku IS NULL OR extracted_at = _mx
)
SELECT date, coalesce(sum(revenue), 0) AS revenue, coalesce(sum(ad_spend), 0) AS ad_spend FROM F
WHERE date >= DATE '2026-12-01' - INTERVAL 35 DAY AND date < DATE '2026-12-01' GROUP BY date
