-- Name master listed by golden then source name.
SELECT * FROM ({master}) ORDER BY golden_name, source_name
