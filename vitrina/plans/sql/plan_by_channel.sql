WITH P AS (
  SELECT channel, line, week_key,
    max(value) FILTER (WHERE metric = 'revenue') AS plan_revenue,
    max(value) FILTER (WHERE metric = 'margin') AS plan_margin,
    max(value) FILTER (WHERE metric = 'margin_pct') AS plan_margin_pct
  FROM (
    SELECT CASE
        WHEN starts_with(label, 'Яндекс Маркет ') THEN 'Yandex'
        WHEN starts_with(label, 'Yandex ') THEN 'Yandex'
        WHEN starts_with(label, 'Ozon ') THEN 'Ozon'
        WHEN starts_with(label, 'Озон ') THEN 'Ozon'
        WHEN starts_with(label, 'ЯМ ') THEN 'Yandex'
        WHEN starts_with(label, 'WB ') OR starts_with(label, 'ВБ ') OR starts_with(label, 'wb ') THEN 'WB'
      END AS channel,
      trim(CASE
        WHEN starts_with(label, 'Яндекс Маркет ') THEN label[15:]
        WHEN starts_with(label, 'Yandex ') THEN label[8:]
        WHEN starts_with(label, 'Ozon ') OR starts_with(label, 'Озон ') THEN label[6:]
        WHEN starts_with(label, 'ЯМ ') OR starts_with(label, 'WB ') OR starts_with(label, 'ВБ ') OR starts_with(label, 'wb ') THEN label[4:]
      END) AS line, metric, week_key, value
    FROM plan_targets)
  WHERE channel IS NOT NULL AND line <> ''
  GROUP BY channel, line, week_key
)
SELECT * FROM P
