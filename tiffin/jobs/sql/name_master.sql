-- Name master: each distinct raw spelling and its golden name.
SELECT s.source_name,
       coalesce(a.golden_name, trim(s.source_name, ' ')) AS golden_name
FROM (SELECT DISTINCT raw_restaurant_name AS source_name FROM order_loads) s
LEFT JOIN name_aliases a ON lower(trim(s.source_name, ' ')) = a.alias_key
