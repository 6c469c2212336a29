WITH F AS (
  SELECT * EXCLUDE (_mx) FROM (
    SELECT *, max(extracted_at) OVER (PARTITION BY channel, sku, date) AS _mx
    FROM (SELECT DISTINCT * FROM channel_facts))
  WHERE sku IS NULL OR extracted_at = _mx
), AD AS (
  SELECT client_id, advertId AS advert_id, try_strptime(split_part(d.date, 'T', 1), '%Y-%m-%d')::DATE AS date,
    coalesce(a.appType, 0) AS app_type, n.nmId AS nm_id, n.name, n.views, n.clicks, n.atbs, n.orders, n.sum, n.sum_price, fetched_at
  FROM ad_stat_pages, unnest(days) AS t1(d), unnest(d.apps) AS t2(a), unnest(a.nms) AS t3(n)
),
ADK AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY client_id, advert_id, date, app_type, nm_id
                                         ORDER BY fetched_at DESC, sum DESC NULLS LAST, views DESC NULLS LAST) AS rn
    FROM AD WHERE client_id IS NOT NULL AND advert_id IS NOT NULL AND date IS NOT NULL AND nm_id IS NOT NULL)
  WHERE rn = 1
),
S AS (SELECT c.sku, ADK.date, sum(ADK.sum) AS stats_spend FROM ADK JOIN sku_catalog c ON c.wb_id = ADK.nm_id GROUP BY ALL),
T AS (SELECT c.sku, F.date, sum(F.ad_spend) AS facts_spend FROM F JOIN sku_catalog c ON upper(F.sku) = c.sku_upper
      WHERE F.channel = 'WB' GROUP BY ALL)
SELECT coalesce(S.sku, T.sku) AS sku, coalesce(S.date, T.date) AS date, S.stats_spend, T.facts_spend,
  T.facts_spend::DOUBLE - S.stats_spend AS diff
FROM S FULL OUTER JOIN T ON S.sku = T.sku AND S.date = T.date
