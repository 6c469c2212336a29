WITH F AS (
  SELECT * EXCLUDE (_mx) FROM (
    SELECT *, max(extracted_at) OVER (PARTITION BY channel, sku, date) AS _mx
    FROM (SELECT DISTINCT * FROM channel_facts))
  WHERE sku IS NULL OR extracted_at = _mx
)
SELECT 'WB' AS channel, NULL::VARCHAR AS line, 2026 AS year, 47 AS week, DATE '2026-11-16' AS start, DATE '2026-11-22' AS "end",
  coalesce(sum(revenue), 0) AS revenue, coalesce(sum(margin), 0) AS margin, coalesce(sum(ad_spend), 0) AS ad_spend,
  count(DISTINCT date) AS days, count(DISTINCT date) = 7 AS complete
FROM F WHERE channel = 'WB' AND date BETWEEN DATE '2026-11-16' AND DATE '2026-11-22' AND date < DATE '2026-12-01'
