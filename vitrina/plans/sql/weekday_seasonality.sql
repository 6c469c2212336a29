WITH F AS (
  SELECT * EXCLUDE (_mx) FROM (
    SELECT *, max(extracted_at) OVER (PARTITION BY channel, sku, date) AS _mx
    FROM (SELECT DISTINCT * FROM channel_facts))
  WHERE sku IS NULL OR extracted_at = _mx
),
R AS (SELECT * FROM F WHERE date < DATE '2026-12-01'),
L AS (SELECT max(date) AS last FROM R),
D AS (SELECT date, line, coalesce(sum(revenue), 0)::DOUBLE AS rev FROM R, L
      WHERE date BETWEEN last - 69 AND last AND line IS NOT NULL GROUP BY date, line),
O AS (SELECT line, avg(rev) AS overall_mean FROM D GROUP BY line HAVING avg(rev) > 0),
W AS (SELECT D.line, isodow(date) - 1 AS weekday, avg(rev) AS weekday_mean, any_value(O.overall_mean) AS overall_mean, count(*) AS n
      FROM D JOIN O USING (line) GROUP BY D.line, isodow(date) - 1 HAVING count(*) >= 4)
SELECT line, weekday, weekday_mean, overall_mean, (weekday_mean - overall_mean) / overall_mean * 100 AS dev_pct, n
FROM W WHERE abs((weekday_mean - overall_mean) / overall_mean * 100) >= 15 ORDER BY line, weekday LIMIT 8
