WITH E AS (
  SELECT e.date, e.item_id, e.warehouse_id, i.article, w.name AS warehouse,
    e.available, e.reserved, e.shipping, e.total, e.on_order
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY (changed_at AT TIME ZONE 'UTC')::DATE, item_id, warehouse_id
      ORDER BY changed_at DESC, history_id DESC) AS rn,
      (changed_at AT TIME ZONE 'UTC')::DATE AS date
    FROM stock_changes WHERE op <> 'D') e
  LEFT JOIN stock_items i ON i.id = e.item_id
  LEFT JOIN warehouses w ON w.id = e.warehouse_id
  WHERE rn = 1
), M AS (
  SELECT DISTINCT s.article, s.month, s.value, c.sku, c.sku_upper
  FROM (SELECT row_number() OVER () AS rid, article, month,
          CASE WHEN regexp_full_match(replace(trim(cost), ',', '.'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
               THEN TRY_CAST(replace(trim(cost), ',', '.') AS DECIMAL(18,4)) END AS value
        FROM cost_sheet WHERE article IS NOT NULL AND article <> '' AND cost IS NOT NULL AND cost <> '') s
  JOIN sku_catalog c ON upper(s.article) = c.sku_upper OR s.article = c.wb_article
    OR s.article = c.ozon_article OR s.article = c.yandex_sku
),
U AS (
  SELECT sku, sku_upper, month, value AS unit_cost FROM (
    SELECT *, row_number() OVER (PARTITION BY sku ORDER BY month DESC NULLS LAST, value DESC NULLS LAST) AS rn FROM M)
  WHERE rn = 1
), T AS (
  SELECT warehouse, upper(article) AS sku, sum(qty) AS in_transit FROM transfers
  WHERE article IS NOT NULL
    AND try_strptime(ship_date, '%d.%m.%Y')::DATE BETWEEN DATE '2026-12-01' - INTERVAL 14 DAY AND DATE '2026-12-01'
  GROUP BY warehouse, upper(article)
), V AS (
  SELECT E.date, E.item_id, E.warehouse_id, upper(E.article) AS sku, E.warehouse, E.available, E.reserved, E.shipping,
    E.total, E.on_order,
    CASE WHEN E.date = max(E.date) OVER (PARTITION BY upper(E.article), E.warehouse) THEN T.in_transit END AS in_transit,
    U.unit_cost
  FROM E LEFT JOIN T ON T.warehouse = E.warehouse AND T.sku = upper(E.article)
  LEFT JOIN U ON U.sku_upper = upper(E.article)
)
SELECT sku, date, sum(available) AS available, sum(reserved) AS reserved, sum(shipping) AS shipping,
  sum(total) AS total, sum(on_order) AS on_order, sum(in_transit) AS in_transit
FROM V WHERE warehouse IN ('Основной склад', 'Склад Север', 'Main DC', 'Склад Юг') AND sku IS NOT NULL
GROUP BY sku, date
