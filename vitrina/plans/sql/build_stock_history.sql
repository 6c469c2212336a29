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
)
SELECT * FROM E
