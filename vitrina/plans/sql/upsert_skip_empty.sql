SELECT channel, sku, date,
  first(line ORDER BY extracted_at DESC, line DESC) FILTER (WHERE line IS NOT NULL AND line <> '') AS line,
  first(ordered_qty ORDER BY extracted_at DESC, ordered_qty DESC) FILTER (WHERE ordered_qty IS NOT NULL AND ordered_qty <> 0) AS ordered_qty,
  first(returned_qty ORDER BY extracted_at DESC, returned_qty DESC) FILTER (WHERE returned_qty IS NOT NULL AND returned_qty <> 0) AS returned_qty,
  first(net_qty ORDER BY extracted_at DESC, net_qty DESC) FILTER (WHERE net_qty IS NOT NULL AND net_qty <> 0) AS net_qty,
  first(revenue ORDER BY extracted_at DESC, revenue DESC) FILTER (WHERE revenue IS NOT NULL AND revenue <> 0) AS revenue,
  first(ad_spend ORDER BY extracted_at DESC, ad_spend DESC) FILTER (WHERE ad_spend IS NOT NULL AND ad_spend <> 0) AS ad_spend,
  first(ad_ratio ORDER BY extracted_at DESC, ad_ratio DESC) FILTER (WHERE ad_ratio IS NOT NULL AND ad_ratio <> '') AS ad_ratio,
  first(margin ORDER BY extracted_at DESC, margin DESC) FILTER (WHERE margin IS NOT NULL AND margin <> 0) AS margin,
  max(extracted_at) AS extracted_at
FROM channel_facts WHERE sku IS NOT NULL GROUP BY channel, sku, date
