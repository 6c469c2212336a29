WITH F AS (
  SELECT * EXCLUDE (_mx) FROM (
    SELECT *, max(extracted_at) OVER (PARTITION BY channel, sku, date) AS _mx
    FROM (SELECT DISTINCT * FROM channel_facts))
  WHERE sku IS NULL OR extracted_at = _mx
),
W AS (SELECT *, replace(replace(ad_ratio, '%', ''), ',', '.').trim() AS t FROM F
      WHERE date >= DATE '2026-12-01' - INTERVAL 35 DAY AND date < DATE '2026-12-01'
      AND channel IS NOT NULL AND line IS NOT NULL),
X AS (SELECT date, channel, line,
        CASE WHEN regexp_full_match(t, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN t::DOUBLE END AS ratio FROM W),
D AS (SELECT date, channel, line, avg(ratio) AS v FROM X GROUP BY ALL),
L AS (SELECT max(date) AS last FROM D),
S AS (SELECT channel, line, max(v) FILTER (WHERE date = last) AS ratio,
        count(v) FILTER (WHERE date < last) AS n, avg(v) FILTER (WHERE date < last) AS mean
      FROM D, L GROUP BY channel, line)
SELECT channel, line, ratio, mean, ratio - mean AS diff,
  row_number() OVER (ORDER BY abs(ratio - mean) DESC, channel, line) AS rank
FROM S WHERE ratio IS NOT NULL AND n >= 5 AND abs(ratio - mean) >= 10
