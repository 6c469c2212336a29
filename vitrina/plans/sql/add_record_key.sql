SELECT *, coalesce(accrual_id, '') || '_' || coalesce(client_id, '') AS record_key FROM ledger_entries
