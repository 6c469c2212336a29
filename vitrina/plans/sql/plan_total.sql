SELECT line, week_key,
  max(value) FILTER (WHERE metric = 'revenue') AS total_plan_revenue,
  max(value) FILTER (WHERE metric = 'margin') AS total_plan_margin,
  max(value) FILTER (WHERE metric = 'margin_pct') AS total_plan_margin_pct
FROM (SELECT nullif(trim(label[6:]), '') AS line, metric, week_key, value FROM plan_targets
      WHERE label = 'Итого' OR starts_with(label, 'Итого '))
GROUP BY line, week_key
