SELECT posting_number, fetched_at, f.product_id, f.price, f.old_price,
  CASE WHEN f.old_price IS NOT NULL AND f.price IS NOT NULL AND f.old_price <> 0 AND (f.old_price - f.price) / f.old_price < 0.1
       THEN round_even(f.price * 1.1, 0) ELSE f.old_price END AS new_old_price,
  coalesce(f.old_price IS NOT NULL AND f.price IS NOT NULL AND f.old_price <> 0 AND (f.old_price - f.price) / f.old_price < 0.1, false) AS changed
FROM postings, unnest(financial_data.products) AS t(f)
