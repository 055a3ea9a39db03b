-- Rows, late rows, undated rows and largest lag per load file.
WITH p AS (SELECT source_file, loaded_at, CAST(CASE
      WHEN regexp_full_match(trim(raw_order_date, ' '), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
        THEN TRY_STRPTIME(trim(raw_order_date, ' '), '%Y-%m-%d')
      WHEN regexp_full_match(trim(raw_order_date, ' '), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
        THEN TRY_STRPTIME(trim(raw_order_date, ' '), '%d/%m/%Y')
      WHEN regexp_full_match(trim(raw_order_date, ' '), '[A-Za-z]{3} [0-9]{1,2} [0-9]{4}')
        THEN TRY_STRPTIME(trim(raw_order_date, ' '), '%b %d %Y')
    END AS DATE) AS d FROM order_loads)
SELECT source_file, count(*) AS rows,
  count(*) FILTER (WHERE d IS NOT NULL AND CAST(loaded_at AS DATE) - d > 2) AS late_rows,
  count(*) FILTER (WHERE d IS NULL) AS undated_rows,
  CAST(max(CAST(loaded_at AS DATE) - d) AS INTEGER) AS max_lag_days
FROM p GROUP BY 1
