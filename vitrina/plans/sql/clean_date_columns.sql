SELECT warehouse, article, ship_date,
  CASE WHEN regexp_full_match(trim(ship_date), '[0-9]{1,2}[.][0-9]{1,2}[.][0-9]{4}')
         THEN try_strptime(trim(ship_date), '%d.%m.%Y')::DATE
       WHEN regexp_full_match(split_part(trim(ship_date), 'T', 1), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN try_strptime(split_part(trim(ship_date), 'T', 1), '%Y-%m-%d')::DATE END AS ship_day,
  qty
FROM transfers
