SELECT channel, sku, date, extracted_at,
  len(list_filter([CASE WHEN channel IS NULL OR channel = '' THEN 'channel' END,
                   CASE WHEN sku IS NULL OR sku = '' THEN 'sku' END,
                   CASE WHEN date IS NULL THEN 'date' END], lambda x: x IS NOT NULL)) = 0 AS accepted,
  list_filter([CASE WHEN channel IS NULL OR channel = '' THEN 'channel' END,
               CASE WHEN sku IS NULL OR sku = '' THEN 'sku' END,
               CASE WHEN date IS NULL THEN 'date' END], lambda x: x IS NOT NULL) AS failed
FROM channel_facts
