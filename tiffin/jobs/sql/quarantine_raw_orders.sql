-- Every failed check of every raw row.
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
  FROM order_loads),
r AS (
  SELECT raw_order_id, source_file, loaded_at, unnest([
    CASE WHEN raw_order_id IS NULL THEN 'missing_id' END,
    CASE WHEN raw_restaurant_name IS NULL THEN 'missing_name' END,
    CASE WHEN order_date IS NULL THEN 'bad_date' END,
    CASE WHEN raw_amount IS NOT NULL AND amount_inr IS NULL THEN 'bad_amount' END,
    CASE WHEN raw_delivery_time IS NOT NULL AND delivery_minutes IS NULL THEN 'bad_minutes' END,
    CASE WHEN area IS NULL OR area NOT IN (SELECT zone_name FROM delivery_zones) THEN 'unknown_area' END
  ]) AS reason FROM p)
SELECT * FROM r WHERE reason IS NOT NULL
