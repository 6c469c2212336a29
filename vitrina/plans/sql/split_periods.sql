WITH F AS (
  SELECT * EXCLUDE (_mx) FROM (
    SELECT *, max(extracted_at) OVER (PARTITION BY channel, sku, date) AS _mx
    FROM (SELECT DISTINCT * FROM channel_facts))
  WHERE sku IS NULL OR extracted_at = _mx
), R AS (SELECT * FROM F WHERE date < DATE '2026-12-01'),
L AS (SELECT max(date) AS last FROM R),
SP AS (SELECT R.*, CASE WHEN date BETWEEN last - 13 AND last THEN 'current' ELSE 'previous' END AS period
       FROM R, L WHERE date BETWEEN last - 27 AND last)
SELECT channel, sku, line, date, revenue, period FROM SP
