SELECT advertId, client_id, fetched_at, d.date, d.views, d.clicks, d.sum, coalesce(len(d.apps), 0) AS apps_count
FROM ad_stat_pages, unnest(days) AS t(d)
