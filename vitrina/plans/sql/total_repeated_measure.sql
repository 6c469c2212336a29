WITH F AS (
  SELECT * EXCLUDE (_mx) FROM (
    SELECT *, max(extracted_at) OVER (PARTITION BY channel, sku, date) AS _mx
    FROM (SELECT DISTINCT * FROM channel_facts))
  WHERE sku IS NULL OR extracted_at = _mx
),
P AS (SELECT channel, line, week_key, max(value) FILTER (WHERE metric = 'revenue') AS plan_revenue FROM (
        SELECT CASE WHEN starts_with(label, 'Яндекс Маркет ') OR starts_with(label, 'Yandex ') OR starts_with(label, 'ЯМ ') THEN 'Yandex'
                    WHEN starts_with(label, 'Ozon ') OR starts_with(label, 'Озон ') THEN 'Ozon'
                    WHEN starts_with(label, 'WB ') OR starts_with(label, 'ВБ ') OR starts_with(label, 'wb ') THEN 'WB' END AS channel,
          trim(CASE WHEN starts_with(label, 'Яндекс Маркет ') THEN label[15:] WHEN starts_with(label, 'Yandex ') THEN label[8:]
                    WHEN starts_with(label, 'Ozon ') OR starts_with(label, 'Озон ') THEN label[6:] ELSE label[4:] END) AS line,
          metric, week_key, value FROM plan_targets)
      WHERE channel IS NOT NULL AND line <> '' GROUP BY ALL),
J AS (SELECT F.channel, F.line, yearweek(F.date) AS week_key, P.plan_revenue FROM F JOIN P
      ON P.channel = F.channel AND P.line = F.line AND P.week_key = yearweek(F.date)
      WHERE F.date >= DATE '2026-12-01' - INTERVAL 35 DAY AND F.date < DATE '2026-12-01' AND F.line IS NOT NULL)
SELECT channel,
  (SELECT sum(pr) FROM (SELECT DISTINCT j2.line, j2.week_key, j2.plan_revenue AS pr FROM J j2
                         WHERE j2.channel = J.channel AND j2.plan_revenue IS NOT NULL)) AS plan_revenue,
  sum(plan_revenue) AS naive_sum
FROM J GROUP BY channel
