WITH F AS (
  SELECT * EXCLUDE (_mx) FROM (
    SELECT *, max(extracted_at) OVER (PARTITION BY channel, sku, date) AS _mx
    FROM (SELECT DISTINCT * FROM channel_facts))
  WHERE sku IS NULL OR extracted_at = _mx
), P AS (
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
),
R AS (SELECT * FROM F WHERE date < DATE '2026-12-01' AND channel IS NOT NULL AND line IS NOT NULL),
L AS (SELECT max(date) AS last, yearweek(max(date)) AS wk FROM R),
A AS (SELECT channel, line, coalesce(sum(revenue), 0)::DOUBLE AS revenue, max(isodow(date)) AS days, any_value(wk) AS wk
      FROM R, L WHERE yearweek(date) = wk GROUP BY channel, line),
J AS (SELECT A.*, P.plan_revenue::DOUBLE AS plan FROM A JOIN P ON A.channel = P.channel AND A.line = P.line AND P.week_key = A.wk
      WHERE P.plan_revenue > 0),
E AS (SELECT channel, line, revenue, plan * greatest(days, 1) / 7 AS expected FROM J)
SELECT channel, line, revenue, expected, (revenue - expected) / expected * 100 AS pct_dev,
  row_number() OVER (ORDER BY abs((revenue - expected) / expected) DESC, channel, line) AS rank
FROM E WHERE abs((revenue - expected) / expected * 100) >= 15
