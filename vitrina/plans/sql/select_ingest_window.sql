SELECT l.* FROM ledger_entries l JOIN accounts a ON a.client_id = l.client_id
WHERE NOT (coalesce(a.status, '') = 'stop' AND a.channel = 'WB')
  AND l.date::TIMESTAMP >= TIMESTAMP '2026-12-01 00:00:00'
      - to_hours(CASE WHEN a.status = 'new' THEN 720 ELSE 96 END)
  AND l.date::TIMESTAMP < TIMESTAMP '2026-12-01 00:00:00'
