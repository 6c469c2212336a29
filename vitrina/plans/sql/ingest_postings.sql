WITH LP AS (
  SELECT * FROM postings p WHERE fetched_at = (SELECT max(fetched_at) FROM postings q
    WHERE q.client_id = p.client_id AND q.posting_number = p.posting_number)
),
LL AS (
  SELECT DISTINCT client_id, posting_number, pr.offer_id, i - 1 AS line_no, status, in_process_at, shipment_date, fetched_at,
    pr.sku, pr.name, pr.quantity,
    CASE WHEN fin IS NOT NULL THEN fin.price ELSE TRY_CAST(trim(pr.price) AS DOUBLE) END AS price,
    fin.product_id, fin.payout, fin.commission_amount, fin.old_price,
    fin.item_services.marketplace_service_item_fulfillment AS fulfillment,
    fin.item_services.marketplace_service_item_direct_flow_trans AS direct_flow_trans,
    fin.item_services.marketplace_service_item_deliv_to_customer AS deliv_to_customer,
    fin.item_services.marketplace_service_item_return_flow_trans AS return_flow_trans
  FROM (SELECT *, generate_subscripts(products, 1) AS i FROM LP) x,
       LATERAL (SELECT x.products[x.i] AS pr, x.financial_data.products[x.i] AS fin) y
),
PLN AS (
  SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY client_id, posting_number, offer_id ORDER BY line_no DESC) AS rn FROM LL)
  WHERE rn = 1
)
SELECT * FROM PLN
