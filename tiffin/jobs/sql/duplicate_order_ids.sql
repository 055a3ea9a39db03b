-- Ids loaded more than once, with conflicts in parsed values.
WITH p AS (SELECT raw_order_id, raw_order_date, raw_customer, raw_area, raw_restaurant_name,
         raw_amount, raw_delivery_time, source_file, loaded_at,
         CAST(CASE
      WHEN regexp_full_match(trim(raw_order_date, ' '), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
        THEN TRY_STRPTIME(trim(raw_order_date, ' '), '%Y-%m-%d')
      WHEN regexp_full_match(trim(raw_order_date, ' '), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
        THEN TRY_STRPTIME(trim(raw_order_date, ' '), '%d/%m/%Y')
      WHEN regexp_full_match(trim(raw_order_date, ' '), '[A-Za-z]{3} [0-9]{1,2} [0-9]{4}')
        THEN TRY_STRPTIME(trim(raw_order_date, ' '), '%b %d %Y')
    END AS DATE) AS order_date,
         CASE WHEN regexp_full_match(replace(raw_amount, '₹', ''), ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *') THEN TRY_CAST(replace(raw_amount, '₹', '') AS DOUBLE) END AS amount_inr,
         CASE WHEN regexp_full_match(trim(replace(raw_delivery_time, 'min', ''), ' '), ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *') THEN CAST(round(TRY_CAST(trim(replace(raw_delivery_time, 'min', ''), ' ') AS DOUBLE)) AS INTEGER) END AS delivery_minutes,
         upper(trim(raw_area, ' ')) AS area
  FROM order_loads)
SELECT raw_order_id AS order_id_raw, count(*) AS copies, count(DISTINCT source_file) AS files,
  min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
  count(DISTINCT to_json(struct_pack(order_date, raw_customer, area, raw_restaurant_name, amount_inr, delivery_minutes))) > 1 AS conflicting
FROM p WHERE raw_order_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1
