SELECT 'dim_users' AS table_name, count(*) AS rows_in FROM raw_users
UNION ALL SELECT 'dim_card_details', count(*) FROM raw_cards
UNION ALL SELECT 'dim_store_details', count(*) FROM raw_stores
UNION ALL SELECT 'dim_products', count(*) FROM raw_products
UNION ALL SELECT 'dim_date_times', count(*) FROM raw_sale_times
UNION ALL SELECT 'orders_table', count(*) FROM raw_orders
