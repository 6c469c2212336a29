WITH F AS (
  SELECT * EXCLUDE (_mx) FROM (
    SELECT *, max(extracted_at) OVER (PARTITION BY channel, sku, date) AS _mx
    FROM (SELECT DISTINCT * FROM channel_facts))
  WHERE sku IS NULL OR extracted_at = _mx
),
R AS (SELECT * FROM F WHERE date < DATE '2026-12-01'),
L AS (SELECT max(date) AS last FROM R),
A AS (SELECT sku, min(cover_days) AS cover_days FROM R, L
      WHERE date = last AND sku IS NOT NULL AND cover_days IS NOT NULL GROUP BY sku HAVING min(cover_days) <= 5)
SELECT A.sku, (SELECT min(name) FROM sku_catalog c WHERE c.sku_upper = upper(A.sku)) AS name, cover_days,
  row_number() OVER (ORDER BY cover_days, A.sku) AS rank
FROM A
