WITH F AS (
  SELECT * EXCLUDE (_mx) FROM (
    SELECT *, max(extracted_at) OVER (PARTITION BY channel, sku, date) AS _mx
    FROM (SELECT DISTINCT * FROM channel_facts))
  WHERE sku IS NULL OR extracted_at = _mx
),
W AS (SELECT * FROM F WHERE date >= DATE '2026-12-01' - INTERVAL 90 DAY AND date < DATE '2026-12-01'),
S AS (SELECT channel, count(*) AS rows, min(date) AS first_date, max(date) AS last_date FROM W GROUP BY channel),
C AS (SELECT DISTINCT channel FROM channel_facts)
SELECT C.channel, coalesce(S.rows, 0) AS rows, S.first_date, S.last_date,
  coalesce(S.rows, 0) >= CASE C.channel WHEN 'WB' THEN 4000 WHEN 'Ozon' THEN 15000 WHEN 'Yandex' THEN 1200 ELSE 0 END
  AND coalesce(S.first_date <= DATE '2026-12-01' - INTERVAL 90 DAY + INTERVAL 5 DAY, false) AS passed
FROM C LEFT JOIN S ON C.channel IS NOT DISTINCT FROM S.channel
