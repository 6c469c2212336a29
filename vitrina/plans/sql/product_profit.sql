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
M AS (
  SELECT DISTINCT s.article, s.month, s.value, c.sku, c.sku_upper
  FROM (SELECT row_number() OVER () AS rid, article, month,
          CASE WHEN regexp_full_match(replace(trim(cost), ',', '.'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
               THEN TRY_CAST(replace(trim(cost), ',', '.') AS DECIMAL(18,4)) END AS value
        FROM cost_sheet WHERE article IS NOT NULL AND article <> '' AND cost IS NOT NULL AND cost <> '') s
  JOIN sku_catalog c ON upper(s.article) = c.sku_upper OR s.article = c.wb_article
    OR s.article = c.ozon_article OR s.article = c.yandex_sku
),
U AS (
  SELECT sku, sku_upper, month, value AS unit_cost FROM (
    SELECT *, row_number() OVER (PARTITION BY sku ORDER BY month DESC NULLS LAST, value DESC NULLS LAST) AS rn FROM M)
  WHERE rn = 1
),
G AS (
  SELECT client_id, report AS realizationreport_id, nm_id, sum(sign * coalesce(quantity, 0)) AS units, sum(sale) AS sales, sum(charge) AS charges
  FROM A GROUP BY ALL
),
T AS (
  SELECT client_id, realizationreport_id, sum(sales) FILTER (WHERE nm_id IS NOT NULL AND sales > 0) AS sold,
    sum(sales - charges) FILTER (WHERE nm_id IS NULL) AS to_spread
  FROM G GROUP BY ALL
),
K AS (SELECT wb_id AS nm_id, min(sku) AS sku FROM sku_catalog WHERE wb_id IS NOT NULL GROUP BY wb_id),
R AS (
  SELECT G.*, sku, CASE WHEN nm_id IS NOT NULL AND sales > 0 AND to_spread IS NOT NULL
                        THEN to_spread::DOUBLE * sales::DOUBLE / sold::DOUBLE ELSE 0 END AS shared
  FROM G JOIN T USING (client_id, realizationreport_id) LEFT JOIN K USING (nm_id)
  WHERE nm_id IS NOT NULL OR sold IS NULL
)
SELECT R.*, (units * unit_cost)::DOUBLE AS cost, (sales - charges)::DOUBLE + shared - (units * unit_cost)::DOUBLE AS profit
FROM R LEFT JOIN U USING (sku)
