WITH F AS (
  SELECT * EXCLUDE (_mx) FROM (
    SELECT *, max(extracted_at) OVER (PARTITION BY channel, sku, date) AS _mx
    FROM (SELECT DISTINCT * FROM channel_facts))
  WHERE sku IS NULL OR extracted_at = _mx
),
A AS (SELECT channel, sku, coalesce(sum(ordered_qty), 0) AS ordered_qty, coalesce(sum(returned_qty), 0) AS returned_qty,
        coalesce(sum(gross_revenue), 0) AS gross_revenue, coalesce(sum(revenue), 0) AS revenue, coalesce(sum(cogs), 0) AS cogs
      FROM F WHERE sku IS NOT NULL AND date >= DATE '2026-12-01' - INTERVAL 30 DAY AND date < DATE '2026-12-01'
      GROUP BY channel, sku)
SELECT *, ordered_qty - returned_qty AS net_qty,
  CASE WHEN ordered_qty - returned_qty <> 0 THEN gross_revenue::DOUBLE / (ordered_qty - returned_qty) END AS buyer_price,
  CASE WHEN revenue <> 0 THEN cogs::DOUBLE / revenue::DOUBLE END AS cost_share
FROM A
