WITH F AS (
  SELECT * EXCLUDE (_mx) FROM (
    SELECT *, max(extracted_at) OVER (PARTITION BY channel, sku, date) AS _mx
    FROM (SELECT DISTINCT * FROM channel_facts))
  WHERE sku IS NULL OR extracted_at = _mx
), R AS (SELECT * FROM F WHERE date < DATE '2026-12-01'),
L AS (SELECT max(date) AS last FROM R),
SP AS (SELECT R.*, CASE WHEN date BETWEEN last - 13 AND last THEN 'current' ELSE 'previous' END AS period
       FROM R, L WHERE date BETWEEN last - 27 AND last),
U AS (UNPIVOT (SELECT period, cogs, commission, acquiring, logistics_fwd, logistics_rev, deductions, ad_spend FROM SP)
      ON cogs, commission, acquiring, logistics_fwd, logistics_rev, deductions, ad_spend INTO NAME item VALUE v),
I AS (SELECT item, coalesce(sum(v) FILTER (WHERE period = 'current'), 0)::DOUBLE AS amount,
        coalesce(sum(v) FILTER (WHERE period = 'previous'), 0)::DOUBLE AS prev_amount FROM U GROUP BY item),
N AS (SELECT * FROM (VALUES ('cogs'), ('commission'), ('acquiring'), ('logistics_fwd'), ('logistics_rev'), ('deductions'), ('ad_spend')) t(item)),
K AS (SELECT N.item, coalesce(I.amount, 0) AS amount, coalesce(I.prev_amount, 0) AS prev_amount FROM N LEFT JOIN I USING (item)
      WHERE coalesce(I.amount, 0) <> 0 OR coalesce(I.prev_amount, 0) <> 0),
RV AS (SELECT coalesce(sum(revenue) FILTER (WHERE period = 'current'), 0)::DOUBLE AS rev FROM SP),
T AS (SELECT item, amount, prev_amount, row_number() OVER (ORDER BY amount DESC, item) AS rank FROM K
      UNION ALL SELECT 'total', sum(amount), sum(prev_amount), 0 FROM K)
SELECT item, amount, prev_amount, CASE WHEN rev <> 0 THEN amount / rev * 100 END AS share_pct,
  CASE WHEN prev_amount <> 0 THEN (amount - prev_amount) / prev_amount * 100 END AS change_pct, rank
FROM T, RV
