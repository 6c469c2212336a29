WITH F AS (
  SELECT * EXCLUDE (_mx) FROM (
    SELECT *, max(extracted_at) OVER (PARTITION BY channel, sku, date) AS _mx
    FROM (SELECT DISTINCT * FROM channel_facts))
  WHERE sku IS NULL OR extracted_at = _mx
),
R AS (SELECT * FROM F WHERE date < DATE '2026-12-01'),
L AS (SELECT max(date) AS last FROM R),
W AS (SELECT line, yearweek(date) AS week_key, coalesce(sum(revenue), 0)::DOUBLE AS rev FROM R, L
      WHERE date BETWEEN last - 69 AND last AND line IS NOT NULL GROUP BY line, yearweek(date)),
K AS (SELECT *, row_number() OVER (PARTITION BY line ORDER BY week_key) - 1 AS pos,
        rank() OVER (PARTITION BY line ORDER BY rev) + (count(*) OVER (PARTITION BY line, rev) - 1) / 2.0 AS rnk,
        count(*) OVER (PARTITION BY line) AS weeks FROM W),
S AS (SELECT line, any_value(weeks) AS weeks,
        CASE WHEN min(rnk) <> max(rnk) THEN corr(rnk, pos) END AS rho,
        avg(rev) FILTER (WHERE pos < greatest(weeks // 3, 1)) AS f,
        avg(rev) FILTER (WHERE pos >= weeks - greatest(weeks // 3, 1)) AS l
      FROM K WHERE weeks >= 5 GROUP BY line)
SELECT line, weeks, rho, CASE WHEN f <> 0 THEN (l - f) / f * 100 END AS change_pct FROM S
WHERE abs(rho) >= 0.6 ORDER BY line LIMIT 8
