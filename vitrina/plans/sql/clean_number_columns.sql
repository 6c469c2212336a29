WITH C AS (SELECT article, month, cost,
  CASE WHEN regexp_full_match(replace(trim(cost), ',', '.'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
       THEN TRY_CAST(replace(trim(cost), ',', '.') AS DECIMAL(18,4)) END AS cost_value FROM cost_sheet)
SELECT *, coalesce(cost_value, 0) AS ad_value, trunc(coalesce(cost_value, 0))::BIGINT AS ad_int FROM C
