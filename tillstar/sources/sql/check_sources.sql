-- For a folder in which every table exists.
SELECT source_name, check_level, true AS found, has_rows
FROM (
  SELECT 'users' AS source_name, 'basic' AS check_level, EXISTS (FROM raw_users) AS has_rows
  UNION ALL SELECT 'cards', 'basic', EXISTS (FROM {{read_card_pdfs}} WHERE page_number = 1)
  UNION ALL SELECT 'products', 'extensive', EXISTS (FROM {{read_product_csv}})
  UNION ALL SELECT 'sale_times', 'extensive', EXISTS (FROM {{read_sale_time_json}})
  UNION ALL SELECT 'stores', 'extensive', EXISTS (
    FROM {{fetch_store_records}}
    WHERE store_number = (SELECT min(store_number) FROM store_responses))
)
