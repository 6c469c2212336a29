WITH L AS (
  SELECT * FROM market_orders QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY fetched_at DESC) = 1
),
C AS (
  SELECT order_id, sum(coalesce(round(e.actual, 2)::DECIMAL(28,2), 0)) AS commission FROM (
    SELECT order_id, e, i FROM (SELECT order_id, unnest(commissions) AS e, generate_subscripts(commissions, 1) AS i FROM L)
    QUALIFY row_number() OVER (PARTITION BY order_id, e.type ORDER BY i DESC) = 1)
  GROUP BY order_id
),
S AS (
  SELECT order_id, sum(CASE e.operationType WHEN 'ACCRUAL' THEN 1 WHEN 'DEDUCTION' THEN -1 ELSE 0 END
                       * coalesce(round(e.amount, 2)::DECIMAL(28,2), 0)) AS subsidy FROM (
    SELECT order_id, e, i FROM (SELECT order_id, unnest(subsidies) AS e, generate_subscripts(subsidies, 1) AS i FROM L)
    QUALIFY row_number() OVER (PARTITION BY order_id, e.type, e.operationType ORDER BY i DESC) = 1)
  GROUP BY order_id
),
P AS (
  SELECT order_id, coalesce(sum(round(e.total, 2)::DECIMAL(28,2)) FILTER (WHERE e.type = 'PAYMENT'), 0) AS paid,
    coalesce(sum(round(e.total, 2)::DECIMAL(28,2)) FILTER (WHERE e.type = 'REFUND'), 0) AS refunded
  FROM (SELECT order_id, unnest(payments) AS e FROM L) GROUP BY order_id
),
I AS (SELECT order_id, unnest(items) AS item, generate_subscripts(items, 1) AS n FROM L),
U AS (SELECT order_id, sum(coalesce(item.count, 0)) AS units FROM I GROUP BY order_id),
B AS (
  SELECT order_id, sum(round(e.total, 2)::DECIMAL(28,2)) AS buyer_total FROM (
    SELECT order_id, e, i FROM (SELECT order_id, n, unnest(item.prices) AS e, generate_subscripts(item.prices, 1) AS i FROM I)
    QUALIFY row_number() OVER (PARTITION BY order_id, n, e.type ORDER BY i DESC) = 1)
  WHERE e.type = 'BUYER' GROUP BY order_id
),
R AS (
  SELECT order_id, sum(item.count) AS returned_units
  FROM (SELECT order_id, unnest(r.items) AS item FROM (SELECT order_id, unnest(returns) AS r FROM L)) GROUP BY order_id
),
J AS (
  SELECT L.order_id, L.client_id, L.status, coalesce(units, 0) AS units, coalesce(buyer_total, 0) AS buyer_total,
    coalesce(commission, 0) AS commission, coalesce(subsidy, 0) AS subsidy, coalesce(paid, 0) AS paid,
    coalesce(refunded, 0) AS refunded, coalesce(returned_units, 0) AS returned_units
  FROM L LEFT JOIN C USING (order_id) LEFT JOIN S USING (order_id) LEFT JOIN P USING (order_id)
  LEFT JOIN U USING (order_id) LEFT JOIN B USING (order_id) LEFT JOIN R USING (order_id)
)
SELECT *, buyer_total + subsidy - commission AS due, buyer_total + subsidy - commission - paid + refunded AS outstanding FROM J
