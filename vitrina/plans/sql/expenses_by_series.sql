WITH F AS (
  SELECT * EXCLUDE (_mx) FROM (
    SELECT *, max(extracted_at) OVER (PARTITION BY channel, sku, date) AS _mx
    FROM (SELECT DISTINCT * FROM channel_facts))
  WHERE sku IS NULL OR extracted_at = _mx
), R AS (SELECT * FROM F WHERE date < DATE '2026-12-01'),
L AS (SELECT max(date) AS last FROM R),
SP AS (SELECT R.*, CASE WHEN date BETWEEN last - 13 AND last THEN 'current' ELSE 'previous' END AS period
       FROM R, L WHERE date BETWEEN last - 27 AND last),
X AS (SELECT *, coalesce(cogs, 0) AS c1, coalesce(commission, 0) AS c2, coalesce(acquiring, 0) AS c3, coalesce(logistics_fwd, 0) AS c4,
        coalesce(logistics_rev, 0) AS c5, coalesce(deductions, 0) AS c6, coalesce(ad_spend, 0) AS c7
      FROM SP WHERE channel IS NOT NULL AND line IS NOT NULL),
A AS (SELECT channel, line,
        coalesce(sum(c1 + c2 + c3 + c4 + c5 + c6 + c7) FILTER (WHERE period = 'current'), 0)::DOUBLE AS cost,
        coalesce(sum(revenue) FILTER (WHERE period = 'current'), 0)::DOUBLE AS revenue,
        CASE WHEN count(*) FILTER (WHERE period = 'previous') > 0
             THEN coalesce(sum(c1 + c2 + c3 + c4 + c5 + c6 + c7) FILTER (WHERE period = 'previous'), 0)::DOUBLE END AS prev_cost
      FROM X GROUP BY channel, line HAVING count(*) FILTER (WHERE period = 'current') > 0)
SELECT channel, line, cost, revenue, CASE WHEN revenue <> 0 THEN cost / revenue * 100 END AS share_pct, prev_cost,
  CASE WHEN prev_cost <> 0 THEN (cost - prev_cost) / prev_cost * 100 END AS change_pct
FROM A WHERE NOT (cost = 0 AND revenue = 0) ORDER BY cost DESC, channel, line LIMIT 12
