-- Each raw area spelling with its area, rows and sibling spellings.
WITH s AS (SELECT raw_area AS area_raw, upper(trim(raw_area, ' ')) AS area, count(*) AS rows
           FROM order_loads WHERE raw_area IS NOT NULL GROUP BY 1)
SELECT area_raw, area, rows, count(*) OVER (PARTITION BY area) AS spellings FROM s
