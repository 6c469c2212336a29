WITH F AS (
  SELECT * EXCLUDE (_mx) FROM (
    SELECT *, max(extracted_at) OVER (PARTITION BY channel, sku, date) AS _mx
    FROM (SELECT DISTINCT * FROM channel_facts))
  WHERE sku IS NULL OR extracted_at = _mx
)
SELECT line, row_number() OVER (ORDER BY encode(line)) AS position FROM (
  SELECT DISTINCT line FROM F WHERE channel = 'WB' AND date BETWEEN DATE '2026-11-16' AND DATE '2026-11-22'
    AND date < DATE '2026-12-01' AND line IS NOT NULL)
