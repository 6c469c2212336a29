WITH F AS (
  SELECT * EXCLUDE (_mx) FROM (
    SELECT *, max(extracted_at) OVER (PARTITION BY channel, sku, date) AS _mx
    FROM (SELECT DISTINCT * FROM channel_facts))
  WHERE sku IS NULL OR extracted_at = _mx
),
R AS (SELECT * FROM F WHERE date < DATE '2026-12-01' AND sku IS NOT NULL),
L AS (SELECT max(date) AS last, max(date) - 1 AS prev FROM R),
N AS (SELECT R.sku, c.name, R.date, R.revenue FROM R LEFT JOIN sku_catalog c ON upper(R.sku) = c.sku_upper),
A AS (
  SELECT sku, name,
    coalesce(sum(revenue) FILTER (WHERE date = prev), 0)::DOUBLE AS prev_revenue,
    coalesce(sum(revenue) FILTER (WHERE date = last), 0)::DOUBLE AS last_revenue
  FROM N, L GROUP BY sku, name),
K AS (
  SELECT *, last_revenue - prev_revenue AS delta,
    CASE WHEN prev_revenue > 0 THEN (last_revenue - prev_revenue) / prev_revenue * 100 END AS pct
  FROM A WHERE (prev_revenue > 0 OR last_revenue > 0)
    AND EXISTS (SELECT 1 FROM R, L WHERE R.date = L.prev))
SELECT * FROM (SELECT *, row_number() OVER (ORDER BY abs(delta) DESC, sku) AS rank FROM K) WHERE rank <= 5
