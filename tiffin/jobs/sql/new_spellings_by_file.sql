-- Per load file: rows, spellings, spellings first seen in the file and their rows.
WITH firsts AS (
  SELECT raw_restaurant_name, source_file AS first_file FROM (
    SELECT raw_restaurant_name, source_file,
           row_number() OVER (PARTITION BY raw_restaurant_name ORDER BY loaded_at, source_file) AS r
    FROM order_loads WHERE raw_restaurant_name IS NOT NULL) WHERE r = 1)
SELECT o.source_file, count(*) AS rows,
       count(DISTINCT o.raw_restaurant_name) AS spellings,
       count(DISTINCT CASE WHEN f.first_file = o.source_file THEN o.raw_restaurant_name END) AS new_spellings,
       count(*) FILTER (WHERE f.first_file = o.source_file) AS new_spelling_rows
FROM order_loads o LEFT JOIN firsts f USING (raw_restaurant_name)
GROUP BY 1
