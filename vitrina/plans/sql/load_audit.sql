WITH B AS (SELECT * FROM ledger_entries WHERE (fetched_at AT TIME ZONE 'UTC')::DATE = DATE '2026-11-30'),
T AS (SELECT DISTINCT accrual_id, client_id, date, service_group, accrual_type, article, sku, name, qty, seller_price, accepted_on, platform, scheme, fee, localisation_index, delivery_hours, amount FROM ledger_entries WHERE (fetched_at AT TIME ZONE 'UTC')::DATE < DATE '2026-11-30'),
A AS (SELECT DISTINCT accrual_id, client_id, date, service_group, accrual_type, article, sku, name, qty, seller_price, accepted_on, platform, scheme, fee, localisation_index, delivery_hours, amount FROM B WHERE accrual_id IS NOT NULL AND client_id IS NOT NULL),
I AS (SELECT * FROM A INTERSECT SELECT * FROM T),
S AS (SELECT client_id, count(*) AS distinct_n,
        (SELECT count(*) FROM I WHERE I.client_id IS NOT DISTINCT FROM A.client_id) AS seen
      FROM A GROUP BY client_id),
C AS (SELECT client_id, count(*) AS received,
        count(*) FILTER (WHERE accrual_id IS NULL OR client_id IS NULL) AS rejected FROM B GROUP BY client_id),
P AS (SELECT C.client_id, received, rejected, coalesce(distinct_n, 0) AS "distinct", coalesce(seen, 0) AS seen,
        coalesce(distinct_n, 0) - coalesce(seen, 0) AS written
      FROM C LEFT JOIN S ON C.client_id IS NOT DISTINCT FROM S.client_id)
SELECT client_id, received, rejected, "distinct", seen, written, received - rejected - written AS skipped FROM P
UNION ALL
SELECT NULL, sum(received), sum(rejected), sum("distinct"), sum(seen), sum(written), sum(received - rejected - written) FROM P
