SELECT table_name, column_name, raw_value, count(*) AS n_rows
FROM {{raw_cells}}
WHERE column_name IN ('card_number', 'staff_numbers', 'ean', 'sale_year', 'sale_month', 'sale_day')
  AND NOT {{is_integer raw_value}}
GROUP BY ALL
