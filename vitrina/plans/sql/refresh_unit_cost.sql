WITH M AS (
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
)
SELECT * FROM U
