SELECT * FROM (
  SELECT 'raw_users' AS table_name, 'date_of_birth' AS column_name, user_uuid AS record_key,
         date_of_birth AS raw_value FROM raw_users
  UNION ALL SELECT 'raw_users', 'join_date', user_uuid, join_date FROM raw_users
  UNION ALL SELECT 'raw_cards', 'date_payment_confirmed', card_number, date_payment_confirmed
            FROM raw_cards
  UNION ALL SELECT 'raw_stores', 'opening_date', store_code, opening_date FROM raw_stores
  UNION ALL SELECT 'raw_products', 'date_added', product_code, date_added FROM raw_products
)
WHERE raw_value IS NOT NULL
