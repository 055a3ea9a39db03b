-- First load of each exact raw order id.
SELECT raw_order_id, raw_order_date, raw_customer, raw_area, raw_restaurant_name,
       raw_amount, raw_delivery_time, source_file, loaded_at
FROM order_loads WHERE raw_order_id IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY raw_order_id
  ORDER BY loaded_at NULLS LAST, source_file NULLS FIRST, raw_order_date NULLS FIRST, raw_customer NULLS FIRST,
           raw_area NULLS FIRST, raw_restaurant_name NULLS FIRST, raw_amount NULLS FIRST,
           raw_delivery_time NULLS FIRST) = 1
