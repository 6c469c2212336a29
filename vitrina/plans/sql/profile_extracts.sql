WITH R AS (SELECT * FROM channel_facts WHERE date >= DATE '2026-12-01' - INTERVAL 90 DAY AND date < DATE '2026-12-01')
SELECT channel, count(*) AS rows, count(DISTINCT (sku, date)) FILTER (WHERE sku IS NOT NULL) AS distinct_keys,
  min(date) AS first_date, max(date) AS last_date, (max(date) - min(date) + 1) - count(DISTINCT date) AS missing_dates,
  sum(revenue) AS revenue, count(*) FILTER (WHERE revenue IS NULL) AS null_revenue_rows,
  NULL::BIGINT AS expected_rows, NULL::DECIMAL(28,4) AS expected_revenue, NULL::DECIMAL(29,4) AS revenue_gap
FROM R GROUP BY channel
