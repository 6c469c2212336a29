WITH F AS (
  SELECT * EXCLUDE (_mx) FROM (
    SELECT *, max(extracted_at) OVER (PARTITION BY channel, sku, date) AS _mx
    FROM (SELECT DISTINCT * FROM channel_facts))
  WHERE sku IS NULL OR extracted_at = _mx
), R AS (SELECT * FROM F WHERE date < DATE '2026-12-01'),
L AS (SELECT max(date) AS last FROM R),
SP AS (SELECT R.*, CASE WHEN date BETWEEN last - 13 AND last THEN 'current' ELSE 'previous' END AS period
       FROM R, L WHERE date BETWEEN last - 27 AND last),
X AS (SELECT *,
        CASE WHEN revenue IS NOT NULL AND revenue <> 0 AND margin IS NOT NULL THEN 100.0 * margin::DOUBLE / revenue::DOUBLE END AS mp,
        CASE WHEN revenue IS NOT NULL AND revenue <> 0 AND channel_cost IS NOT NULL THEN 100.0 * channel_cost::DOUBLE / revenue::DOUBLE END AS cc,
        gross_revenue - channel_cost AS recv
      FROM SP WHERE channel IS NOT NULL AND line IS NOT NULL),
A AS (SELECT channel, line,
        coalesce(sum(margin) FILTER (WHERE period = 'current'), 0)::DOUBLE AS margin,
        CASE WHEN count(*) FILTER (WHERE period = 'previous') > 0 THEN coalesce(sum(margin) FILTER (WHERE period = 'previous'), 0)::DOUBLE END AS prev_margin,
        avg(mp) FILTER (WHERE period = 'current') AS margin_pct, avg(mp) FILTER (WHERE period = 'previous') AS prev_mp,
        avg(cc) FILTER (WHERE period = 'current') AS channel_cost_pct,
        sum(recv) FILTER (WHERE period = 'current')::DOUBLE AS receivable
      FROM X GROUP BY channel, line HAVING count(*) FILTER (WHERE period = 'current') > 0)
SELECT channel, line, margin, prev_margin,
  CASE WHEN prev_margin <> 0 THEN (margin - prev_margin) / prev_margin * 100 END AS margin_change_pct,
  margin_pct, margin_pct - prev_mp AS margin_pct_change, channel_cost_pct, receivable
FROM A ORDER BY margin DESC, channel, line LIMIT 12
