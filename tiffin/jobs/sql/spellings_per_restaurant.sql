-- Spellings, orders and revenue per golden name, with the best spelling's revenue.
WITH per AS (
  SELECT raw_restaurant_name, count(*) AS orders, sum(CASE WHEN regexp_full_match(replace(raw_amount, '₹', ''), ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *') THEN TRY_CAST(replace(raw_amount, '₹', '') AS DOUBLE) END) AS revenue
  FROM order_loads WHERE raw_restaurant_name IS NOT NULL GROUP BY 1)
SELECT m.golden_name, count(*) AS spellings, sum(orders)::BIGINT AS orders,
       sum(revenue) AS revenue_inr, max(revenue) AS best_spelling_revenue_inr
FROM per JOIN ({master}) m ON per.raw_restaurant_name = m.source_name
GROUP BY 1
