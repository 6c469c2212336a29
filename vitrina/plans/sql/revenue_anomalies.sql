WITH F AS (
  SELECT * EXCLUDE (_mx) FROM (
    SELECT *, max(extracted_at) OVER (PARTITION BY channel, sku, date) AS _mx
    FROM (SELECT DISTINCT * FROM channel_facts))
  WHERE sku IS NULL OR extracted_at = _mx
),
W AS (SELECT * FROM F WHERE date >= DATE '2026-12-01' - INTERVAL 35 DAY AND date < DATE '2026-12-01'
      AND channel IS NOT NULL AND line IS NOT NULL),
D AS (SELECT channel, line, date, coalesce(sum(revenue), 0)::DOUBLE AS v FROM W GROUP BY channel, line, date),
L AS (SELECT max(date) AS last FROM D),
S AS (
  SELECT channel, line,
    max(v) FILTER (WHERE date = last) AS x,
    count(*) FILTER (WHERE date < last) AS n_hist,
    avg(v) FILTER (WHERE date < last) AS hist_mean,
    stddev_pop(v) FILTER (WHERE date < last) AS hist_sd,
    count(*) FILTER (WHERE date < last AND dayofweek(date) = dayofweek(last)) AS n_day,
    avg(v) FILTER (WHERE date < last AND dayofweek(date) = dayofweek(last)) AS day_mean,
    stddev_pop(v) FILTER (WHERE date < last AND dayofweek(date) = dayofweek(last)) AS day_sd
  FROM D, L GROUP BY channel, line),
B AS (
  SELECT channel, line, x,
    CASE WHEN n_day >= 2 THEN day_mean ELSE hist_mean END AS mean,
    CASE WHEN n_day >= 2 THEN day_sd ELSE hist_sd END AS sd,
    CASE WHEN n_day >= 2 THEN n_day ELSE n_hist END AS baseline_days
  FROM S WHERE x IS NOT NULL AND n_hist >= 5 AND NOT (x < 500 AND hist_mean < 500)),
R AS (
  SELECT channel, line, x AS revenue, mean, (x - mean) / mean * 100 AS pct_dev,
    CASE WHEN sd = 0 THEN 0 ELSE (x - mean) / sd END AS z, baseline_days
  FROM B WHERE mean > 0)
SELECT *, row_number() OVER (ORDER BY abs(pct_dev) DESC, channel, line) AS rank
FROM R WHERE abs(pct_dev) >= 20 OR abs(z) >= 2
