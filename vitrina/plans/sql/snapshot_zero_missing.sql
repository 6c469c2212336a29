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
),
T AS (SELECT * FROM E WHERE date = DATE '2026-11-29'),
S AS (SELECT * FROM E WHERE date = DATE '2026-11-30'),
Z AS (SELECT item_id, warehouse_id, date,
        CASE WHEN warehouse_id IN (SELECT warehouse_id FROM S) THEN 0 ELSE available END AS available,
        CASE WHEN warehouse_id IN (SELECT warehouse_id FROM S) THEN 0 ELSE reserved END AS reserved,
        CASE WHEN warehouse_id IN (SELECT warehouse_id FROM S) THEN 0 ELSE shipping END AS shipping,
        total, on_order FROM T)
SELECT * FROM Z WHERE NOT EXISTS (SELECT 1 FROM S WHERE S.item_id IS NOT DISTINCT FROM Z.item_id
                                   AND S.warehouse_id IS NOT DISTINCT FROM Z.warehouse_id)
UNION ALL SELECT item_id, warehouse_id, date, available, reserved, shipping, total, on_order FROM S
