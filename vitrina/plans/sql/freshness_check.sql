SELECT NULL::VARCHAR AS channel, max(date) FILTER (WHERE date < DATE '2026-12-01') AS newest_date,
  coalesce(max(date) FILTER (WHERE date < DATE '2026-12-01') < DATE '2026-11-30', true) AS stale FROM channel_facts
UNION ALL
SELECT channel, max(date) FILTER (WHERE date < DATE '2026-12-01'),
  coalesce(max(date) FILTER (WHERE date < DATE '2026-12-01') < DATE '2026-11-30', true) FROM channel_facts GROUP BY channel
