WITH AD AS (
  SELECT client_id, advertId AS advert_id, try_strptime(split_part(d.date, 'T', 1), '%Y-%m-%d')::DATE AS date,
    coalesce(a.appType, 0) AS app_type, n.nmId AS nm_id, n.name, n.views, n.clicks, n.atbs, n.orders, n.sum, n.sum_price, fetched_at
  FROM ad_stat_pages, unnest(days) AS t1(d), unnest(d.apps) AS t2(a), unnest(a.nms) AS t3(n)
),
ADK AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY client_id, advert_id, date, app_type, nm_id
                                         ORDER BY fetched_at DESC, sum DESC NULLS LAST, views DESC NULLS LAST) AS rn
    FROM AD WHERE client_id IS NOT NULL AND advert_id IS NOT NULL AND date IS NOT NULL AND nm_id IS NOT NULL)
  WHERE rn = 1
)
SELECT client_id, advert_id, nm_id, count(DISTINCT fetched_at) AS pages FROM AD
WHERE nm_id IS NOT NULL AND nm_id <> 0 GROUP BY ALL
