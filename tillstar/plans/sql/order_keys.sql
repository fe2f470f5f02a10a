-- Every non-null foreign key of the cleaned orders.
UNPIVOT {{typed_orders}}
ON user_uuid AS 'dim_users', card_number AS 'dim_card_details', store_code AS 'dim_store_details',
   product_code AS 'dim_products', date_uuid AS 'dim_date_times'
INTO NAME table_name VALUE key_value
