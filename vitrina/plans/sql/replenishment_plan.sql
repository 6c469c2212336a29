WITH F AS (
  SELECT * EXCLUDE (_mx) FROM (
    SELECT *, max(extracted_at) OVER (PARTITION BY channel, sku, date) AS _mx
    FROM (SELECT DISTINCT * FROM channel_facts))
  WHERE sku IS NULL OR extracted_at = _mx
),
Sold AS (SELECT upper(sku) AS sku, sum(net_qty) AS n FROM F
         WHERE date >= DATE '2026-12-01' - INTERVAL 30 DAY AND date < DATE '2026-12-01' GROUP BY 1),
Held AS (
  SELECT upper(sku) AS sku, sum(channel_stock) AS n FROM (
    SELECT sku, channel_stock FROM F WHERE sku IS NOT NULL AND date <= DATE '2026-12-01' AND channel_stock IS NOT NULL
    QUALIFY date = max(date) OVER (PARTITION BY channel, sku)) GROUP BY 1),
Own AS (
  SELECT upper(i.article) AS sku, sum(c.available) AS n FROM (
    SELECT * FROM stock_changes WHERE op <> 'D' AND (changed_at AT TIME ZONE 'UTC')::DATE < DATE '2026-12-01'
    QUALIFY row_number() OVER (PARTITION BY item_id, warehouse_id ORDER BY changed_at DESC, history_id DESC) = 1) c
  JOIN stock_items i ON i.id = c.item_id GROUP BY 1),
Sent AS (
  SELECT upper(article) AS sku, sum(qty) AS n FROM transfers
  WHERE try_strptime(ship_date, '%d.%m.%Y')::DATE BETWEEN DATE '2026-12-01' - INTERVAL 14 DAY AND DATE '2026-12-01' GROUP BY 1),
Bought AS (
  SELECT upper(article) AS sku, sum(qty) AS n FROM supplier_shipments
  WHERE shipped_on <= DATE '2026-12-01' AND (received_on IS NULL OR received_on > DATE '2026-12-01') GROUP BY 1),
J AS (
  SELECT c.sku, coalesce(Sold.n, 0) AS sold_30, coalesce(Held.n, 0) AS channel_stock, coalesce(Own.n, 0) AS own_stock,
    coalesce(Sent.n, 0) AS to_market, coalesce(Bought.n, 0) AS inbound
  FROM (SELECT DISTINCT sku_upper AS sku FROM sku_catalog) c
  LEFT JOIN Sold USING (sku) LEFT JOIN Held USING (sku) LEFT JOIN Own USING (sku) LEFT JOIN Sent USING (sku) LEFT JOIN Bought USING (sku)
)
SELECT *, greatest(0, ceil(sold_30 * 2 - channel_stock - own_stock - to_market - inbound))::BIGINT AS order_qty FROM J
