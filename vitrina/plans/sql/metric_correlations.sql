WITH F AS (
  SELECT * EXCLUDE (_mx) FROM (
    SELECT *, max(extracted_at) OVER (PARTITION BY channel, sku, date) AS _mx
    FROM (SELECT DISTINCT * FROM channel_facts))
  WHERE sku IS NULL OR extracted_at = _mx
),
R AS (SELECT * FROM F WHERE date < DATE '2026-12-01'),
L AS (SELECT max(date) AS last FROM R),
G AS (SELECT date, channel, line, sum(revenue)::DOUBLE AS revenue, sum(ad_spend)::DOUBLE AS ad_spend,
        avg(CASE WHEN revenue <> 0 AND ad_spend IS NOT NULL THEN 100.0 * ad_spend::DOUBLE / revenue::DOUBLE END) AS ad_ratio,
        avg(CASE WHEN revenue <> 0 AND margin IS NOT NULL THEN 100.0 * margin::DOUBLE / revenue::DOUBLE END) AS margin_pct,
        avg(CASE WHEN revenue <> 0 AND channel_cost IS NOT NULL THEN 100.0 * channel_cost::DOUBLE / revenue::DOUBLE END) AS channel_cost_pct,
        avg(CASE WHEN clicks > 0 AND funnel_orders IS NOT NULL THEN 100.0 * funnel_orders / clicks END) AS conversion,
        avg(negatives) AS negatives, avg(rating) AS rating, avg(cover_days) AS cover_days
      FROM R, L WHERE date BETWEEN last - 59 AND last AND channel IS NOT NULL AND line IS NOT NULL GROUP BY date, channel, line),
U AS (SELECT date, channel, line, k, v FROM G UNPIVOT INCLUDE NULLS (v FOR k IN (revenue, ad_spend, ad_ratio, margin_pct, channel_cost_pct, conversion, negatives, rating, cover_days))),
O AS (SELECT * FROM (VALUES ('revenue', 1), ('ad_spend', 2), ('ad_ratio', 3), ('margin_pct', 4), ('channel_cost_pct', 5), ('conversion', 6), ('negatives', 7), ('rating', 8), ('cover_days', 9)) t(k, o)),
P AS (SELECT a.k AS metric_a, b.k AS metric_b, corr(b.v, a.v) AS r, count(*) AS n,
        min(a.v) = max(a.v) OR min(b.v) = max(b.v) AS constant
      FROM U a JOIN U b ON a.date = b.date AND a.channel = b.channel AND a.line = b.line
      JOIN O oa ON oa.k = a.k JOIN O ob ON ob.k = b.k
      WHERE oa.o < ob.o AND a.v IS NOT NULL AND b.v IS NOT NULL GROUP BY a.k, b.k)
SELECT metric_a, metric_b, r, n, abs(r) >= 0.7 AS strong FROM P
WHERE n >= 15 AND NOT constant AND abs(r) >= 0.4 ORDER BY abs(r) DESC, metric_a, metric_b LIMIT 8
