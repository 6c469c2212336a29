WITH R AS (SELECT DISTINCT * FROM channel_facts WHERE date >= DATE '2026-12-01' - INTERVAL 90 DAY AND date < DATE '2026-12-01'),
M AS (SELECT channel, upper(sku) AS su,
        coalesce(sum(revenue), 0) <> 0 OR coalesce(sum(returns_amount), 0) <> 0
        OR coalesce(sum(CASE WHEN channel = 'Yandex' THEN channel_discount ELSE deductions END), 0) <> 0
        OR coalesce(sum(ad_spend), 0) <> 0 AS moving
      FROM R GROUP BY channel, upper(sku)),
C AS (SELECT 'WB' AS channel, sku, sku_upper, coalesce(on_wb, false) AS by_flag FROM sku_catalog
      UNION ALL SELECT 'Ozon', sku, sku_upper, coalesce(on_ozon, false) FROM sku_catalog
      UNION ALL SELECT 'Yandex', sku, sku_upper, coalesce(on_yandex, false) FROM sku_catalog)
SELECT C.channel, C.sku, C.by_flag, coalesce(M.moving, false) AS by_activity
FROM C LEFT JOIN M ON C.channel = M.channel AND C.sku_upper = M.su
WHERE C.by_flag OR coalesce(M.moving, false)
