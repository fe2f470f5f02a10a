-- Every cleaned row of the star as its table, its key, its content and whether it fits.
SELECT 'dim_users' AS table_name, user_uuid AS key_value, to_json(t) AS content, fits
FROM {{typed_users}} t
UNION ALL SELECT 'dim_card_details', card_number, to_json(t), fits FROM {{typed_cards}} t
UNION ALL SELECT 'dim_store_details', store_code, to_json(t), fits FROM {{typed_stores}} t
UNION ALL SELECT 'dim_products', product_code, to_json(t), fits FROM {{typed_products}} t
UNION ALL SELECT 'dim_date_times', date_uuid, to_json(t), fits FROM {{typed_sale_times}} t
UNION ALL SELECT 'orders_table', level_0::VARCHAR, to_json(t), fits FROM {{typed_orders}} t
