SELECT accrual_id, client_id, date, service_group, accrual_type, article, sku, name, qty, seller_price, accepted_on, platform, scheme, fee, localisation_index, delivery_hours, amount, min((fetched_at AT TIME ZONE 'UTC')::DATE) AS loaded_on
FROM ledger_entries GROUP BY ALL
