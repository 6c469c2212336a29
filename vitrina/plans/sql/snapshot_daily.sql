SELECT DISTINCT (fetched_at AT TIME ZONE 'UTC')::DATE AS snapshot_date, client_id, posting_number, status, in_process_at, shipment_date, fetched_at
FROM postings p
WHERE fetched_at = (SELECT max(fetched_at) FROM postings q WHERE q.client_id = p.client_id AND q.posting_number = p.posting_number
                     AND (q.fetched_at AT TIME ZONE 'UTC')::DATE = (p.fetched_at AT TIME ZONE 'UTC')::DATE)
