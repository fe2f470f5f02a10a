WITH cells AS (
  SELECT 'longitude' AS column_name, row_index, longitude AS raw_value FROM raw_stores
  UNION ALL SELECT 'latitude', row_index, latitude FROM raw_stores
  UNION ALL SELECT 'staff_numbers', row_index, staff_numbers FROM raw_stores
  UNION ALL SELECT 'product_price', row_index, product_price FROM raw_products
)
SELECT *, if(raw_value LIKE '-%', -plain_number, plain_number) AS signed_number
FROM (SELECT *, {{plain_number raw_value}} AS plain_number FROM cells)
