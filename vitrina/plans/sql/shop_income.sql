WITH V AS (
  SELECT rrd_id, client_id, fetched_at, 1 AS version, old.realizationreport_id AS report, old.supplier_oper_name AS kind,
    old.doc_type_name AS doc, old.rr_dt AS day, old.quantity AS quantity, old.nm_id AS nm_id, old.ppvz_for_pay AS pay, old.delivery_rub AS delivery,
    old.penalty AS penalty, old.storage_fee AS storage, old.acceptance AS acceptance
  FROM finance_rows WHERE old IS NOT NULL
  UNION ALL
  SELECT rrd_id, client_id, fetched_at, 2, new.reportId, new.sellerOperName, new.docTypeName, new.rrDate, new.quantity, new.nmId,
    new.forPay, new.deliveryService, new.penalty, new.paidStorage, new.paidAcceptance
  FROM finance_rows WHERE new IS NOT NULL
),
W AS (
  SELECT *, CASE WHEN doc IS NOT DISTINCT FROM 'Возврат' THEN -1 ELSE 1 END AS sign FROM V
  WHERE rrd_id IS NOT NULL AND report IS NOT NULL AND kind IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY rrd_id, report, kind ORDER BY fetched_at DESC, version DESC) = 1
),
A AS (
  SELECT *, sign * coalesce(round(pay, 2)::DECIMAL(28,2), 0) AS sale, coalesce(round(delivery, 2)::DECIMAL(28,2), 0)
    + coalesce(round(penalty, 2)::DECIMAL(28,2), 0) + coalesce(round(storage, 2)::DECIMAL(28,2), 0)
    + coalesce(round(acceptance, 2)::DECIMAL(28,2), 0) AS charge FROM W
),
O AS (
  SELECT client_id, created_at, list_sum(list_transform(coalesce(payments, []), lambda p: coalesce(round(p.total, 2)::DECIMAL(28,2), 0)
           * CASE p.type WHEN 'PAYMENT' THEN 1 WHEN 'REFUND' THEN -1 ELSE 0 END)) AS amount
  FROM market_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY fetched_at DESC) = 1
),
E AS (
  SELECT client_id, day, 'wb' AS source, (sale - charge)::DECIMAL(38,4) AS amount FROM A
  UNION ALL SELECT client_id, date, 'ozon', amount FROM (SELECT DISTINCT * EXCLUDE (fetched_at) FROM ledger_entries)
  UNION ALL SELECT client_id, (created_at AT TIME ZONE 'UTC')::DATE, 'yandex', amount FROM O
),
S AS (
  SELECT trim(name, ' ') AS shop, date_trunc('month', day)::DATE AS month,
    coalesce(round(sum(amount) FILTER (WHERE source = 'wb'), 2), 0) AS wb, coalesce(round(sum(amount) FILTER (WHERE source = 'ozon'), 2), 0) AS ozon,
    coalesce(round(sum(amount) FILTER (WHERE source = 'yandex'), 2), 0) AS yandex
  FROM E LEFT JOIN accounts USING (client_id) GROUP BY ALL
)
SELECT *, wb + ozon + yandex AS total FROM S
