WITH F AS (
  SELECT * EXCLUDE (_mx) FROM (
    SELECT *, max(extracted_at) OVER (PARTITION BY channel, sku, date) AS _mx
    FROM (SELECT DISTINCT * FROM channel_facts))
  WHERE sku IS NULL OR extracted_at = _mx
), R AS (SELECT * FROM F WHERE date < DATE '2026-12-01'),
L AS (SELECT max(date) AS last FROM R),
SP AS (SELECT R.*, CASE WHEN date BETWEEN last - 13 AND last THEN 'current' ELSE 'previous' END AS period
       FROM R, L WHERE date BETWEEN last - 27 AND last),
X AS (SELECT *, CASE WHEN revenue IS NOT NULL AND revenue <> 0 AND ad_spend IS NOT NULL THEN 100.0 * ad_spend::DOUBLE / revenue::DOUBLE END AS ratio
      FROM SP WHERE channel IS NOT NULL AND line IS NOT NULL),
A AS (SELECT channel, line,
        coalesce(sum(ad_spend) FILTER (WHERE period = 'current'), 0)::DOUBLE AS spend,
        CASE WHEN count(*) FILTER (WHERE period = 'previous') > 0 THEN coalesce(sum(ad_spend) FILTER (WHERE period = 'previous'), 0)::DOUBLE END AS prev_spend,
        avg(ratio) FILTER (WHERE period = 'current') AS ad_ratio, avg(ratio) FILTER (WHERE period = 'previous') AS prev_ratio,
        coalesce(sum(revenue) FILTER (WHERE period = 'current'), 0)::DOUBLE AS revenue
      FROM X GROUP BY channel, line HAVING count(*) FILTER (WHERE period = 'current') > 0),
B AS (SELECT channel, line, spend, prev_spend,
        CASE WHEN prev_spend <> 0 THEN (spend - prev_spend) / prev_spend * 100 END AS spend_change_pct,
        ad_ratio, ad_ratio - prev_ratio AS ad_ratio_change, revenue,
        CASE WHEN spend > 0 THEN revenue / spend END AS roas
      FROM A WHERE NOT (spend <= 0 AND coalesce(prev_spend, 0) = 0))
SELECT * FROM B ORDER BY spend DESC, channel, line LIMIT 12
