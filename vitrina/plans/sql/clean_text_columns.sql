SELECT accrual_id, fetched_at,
  CASE WHEN strpos(accrual_type, ', документ') > 0 THEN left(accrual_type, strpos(accrual_type, ', документ') - 1) ELSE accrual_type END AS accrual_type_clean,
  ltrim(article, '''') AS article_clean,
  left(name, 255) AS name_clean
FROM ledger_entries
