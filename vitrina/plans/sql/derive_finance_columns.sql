SELECT channel, sku, date, extracted_at, gross_revenue, channel_cost, net_qty, list_price,
  gross_revenue - channel_cost AS receivable, net_qty * list_price AS list_revenue FROM channel_facts
