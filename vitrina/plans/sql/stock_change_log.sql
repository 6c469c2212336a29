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
B AS (SELECT * FROM E WHERE date = DATE '2026-11-29'),
A AS (SELECT * FROM E WHERE date = DATE '2026-11-30')
SELECT CASE WHEN B.date IS NULL THEN 'I' WHEN A.date IS NULL THEN 'D' ELSE 'U' END AS op,
  coalesce(A.item_id, B.item_id) AS item_id, coalesce(A.warehouse_id, B.warehouse_id) AS warehouse_id,
  CASE WHEN A.date IS NULL THEN B.available ELSE A.available END AS available,
  CASE WHEN A.date IS NULL THEN B.on_order ELSE A.on_order END AS on_order,
  CASE WHEN A.date IS NULL THEN B.reserved ELSE A.reserved END AS reserved,
  CASE WHEN A.date IS NULL THEN B.shipping ELSE A.shipping END AS shipping,
  CASE WHEN A.date IS NULL THEN B.total ELSE A.total END AS total,
  TIMESTAMPTZ '2026-11-30 23:59:59+00' AS changed_at
FROM B FULL OUTER JOIN A ON A.item_id IS NOT DISTINCT FROM B.item_id AND A.warehouse_id IS NOT DISTINCT FROM B.warehouse_id
WHERE B.date IS NULL OR A.date IS NULL
  OR A.available IS DISTINCT FROM B.available OR A.on_order IS DISTINCT FROM B.on_order
  OR A.reserved IS DISTINCT FROM B.reserved OR A.shipping IS DISTINCT FROM B.shipping OR A.total IS DISTINCT FROM B.total
