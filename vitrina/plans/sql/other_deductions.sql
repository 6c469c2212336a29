WITH D AS (SELECT DISTINCT accrual_id, client_id, date, service_group, accrual_type, article, sku, name, qty, seller_price, accepted_on, platform, scheme, fee, localisation_index, delivery_hours, amount FROM ledger_entries
           WHERE date >= DATE '2026-12-01' - INTERVAL 90 DAY AND date < DATE '2026-12-01'
             AND accrual_type IN ('Нарушение сроков', 'Размещение товаров', 'Компенсация за повреждение'))
SELECT D.date, a.name AS shop, D.accrual_type, round(-sum(D.amount), 2) AS amount
FROM D LEFT JOIN accounts a ON a.client_id = D.client_id
GROUP BY D.date, a.name, D.accrual_type HAVING count(D.amount) > 0
