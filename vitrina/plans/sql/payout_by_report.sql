WITH V AS (
  SELECT rrd_id, client_id, fetched_at, 1 AS version, old.realizationreport_id AS report, old.supplier_oper_name AS kind,
    old.doc_type_name AS doc, old.rr_dt AS day, old.quantity AS quantity, old.ppvz_for_pay AS pay, old.delivery_rub AS delivery,
    old.penalty AS penalty, old.storage_fee AS storage, old.acceptance AS acceptance
  FROM finance_rows WHERE old IS NOT NULL
  UNION ALL
  SELECT rrd_id, client_id, fetched_at, 2, new.reportId, new.sellerOperName, new.docTypeName, new.rrDate, new.quantity,
    new.forPay, new.deliveryService, new.penalty, new.paidStorage, new.paidAcceptance
  FROM finance_rows WHERE new IS NOT NULL
),
W AS (
  SELECT *, doc IS NOT DISTINCT FROM 'Возврат' AS back FROM V
  WHERE rrd_id IS NOT NULL AND report IS NOT NULL AND kind IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY rrd_id, report, kind ORDER BY fetched_at DESC, version DESC) = 1
),
T AS (
  SELECT client_id, report AS realizationreport_id, min(day) AS first_day, max(day) AS last_day,
    sum(CASE WHEN back THEN -1 ELSE 1 END * coalesce(quantity, 0)) AS units,
    coalesce(sum(round(pay, 2)::DECIMAL(28,2)) FILTER (WHERE NOT back), 0) AS sales,
    coalesce(sum(round(pay, 2)::DECIMAL(28,2)) FILTER (WHERE back), 0) AS returns,
    coalesce(sum(round(delivery, 2)::DECIMAL(28,2)), 0) AS delivery, coalesce(sum(round(penalty, 2)::DECIMAL(28,2)), 0) AS penalty,
    coalesce(sum(round(storage, 2)::DECIMAL(28,2)), 0) AS storage,
    coalesce(sum(round(acceptance, 2)::DECIMAL(28,2)), 0) AS acceptance
  FROM W GROUP BY client_id, report
)
SELECT *, sales - returns - delivery - penalty - storage - acceptance AS payout FROM T
